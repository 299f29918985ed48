"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from mailquarry.jobs import archive, authors, index, learning, search_index, streams
from mailquarry.queries.catalog import all_queries
from mailquarry.session import build_session
from mailquarry.sources import store


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of archive tables."""
    queries = all_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. The queries are: {', '.join(queries)}"
        )
    return queries[name](spark, data_dir)


def digest(
    spark: SparkSession, location: str, terms: Sequence[str], zone: str = "UTC"
) -> DataFrame:
    """Summarise the mail that followed the first search hit on the same day."""
    return index.build_first_day_digest(spark, location, terms, zone).rows.orderBy(
        "pos"
    )


COMMANDS: dict[str, Callable] = {
    "load-avro": archive.load_avro,
    "load-json": archive.load_json,
    "count-headers": archive.count_headers,
    "find-correspondents": archive.find_correspondents,
    "store-by-time": archive.store_by_time,
    "mail-of-days": archive.mail_of_days,
    "unify-mail": archive.unify_mail,
    "export-text": archive.export_text,
    "store-archive": archive.store_archive,
    "merge-arrivals": archive.merge_arrivals,
    "fetch": archive.fetch_ids,
    "fetch-history": archive.fetch_history,
    "drill-down": archive.drill_down,
    "folder-report": archive.report_folder_totals,
    "build-scores": index.build_scores,
    "search-scores": index.search_scores,
    "build-index": index.build_index,
    "refresh-index": index.refresh_index,
    "build-search-index": search_index.build_search_index,
    "refresh-search-index": search_index.refresh_search_index,
    "changed-hits": search_index.changed_hits,
    "answer-searches": search_index.answer_searches,
    "find-mail": search_index.find_mail,
    "review-set": search_index.review_set,
    "mail-during": search_index.mail_during_subject,
    "mail-after-hits": search_index.mail_after_hits,
    "digest": digest,
    "rank-searches": index.rank_searches,
    "suggest-spellings": index.suggest_spellings,
    "sentences-from-records": authors.sentences_from_records,
    "sentences-from-json": authors.sentences_from_json,
    "train-from-records": authors.train_from_records,
    "train-from-json": authors.train_from_json,
    "train-owners": authors.train_owners,
    "generate-random": authors.generate_random,
    "generate-greedy": authors.generate_greedy,
    "generate-with-rule": authors.generate_with_rule,
    "score-sentences": authors.score_sentences,
    "learn-authors": learning.learn_authors,
    "learn-folders": learning.learn_folders,
    "label-mail": learning.label_mail,
    "find-clusters": learning.find_clusters,
    "find-topics": learning.find_topics,
    "learn-topics": learning.learn_topics,
    "topic-keywords": learning.topic_keywords,
    "topic-mixes": learning.topic_mixes,
    "follow-mail": streams.follow_mail,
    "follow-keywords": streams.follow_keywords,
    "follow-senders": streams.follow_senders,
    "follow-daily-volume": streams.follow_daily_volume,
    "follow-folders": streams.follow_folders,
    "follow-author": streams.follow_author,
    "superseded-versions": archive.superseded_folders,
    "query": run_query,
}


def build_parser(jobs: dict[str, Callable] = COMMANDS) -> argparse.ArgumentParser:
    """Build the parser, mapping required job parameters to positionals and the rest to options."""
    parser = argparse.ArgumentParser(
        prog="mailquarry", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        signature = inspect.signature(job)
        for parameter in list(signature.parameters.values())[1:]:
            _add_cli_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="LOCATION", help="store the result as a table"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] = COMMANDS
) -> None:
    """Run the selected job and print or save its result."""
    args = vars(build_parser(jobs).parse_args(argv))
    job = jobs[args.pop("command")]
    save_location = args.pop("save", None)
    num_rows = args.pop("show", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mailquarry").setLevel(logging.INFO)

    result = job(build_session(), **args)
    if save_location:
        print(store.publish(result, save_location))
    elif isinstance(result, DataFrame):
        result.show(num_rows, truncate=120)
    else:
        print(*(result if isinstance(result, list) else [result]), sep="\n")


def _add_cli_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    numeric_types = [
        t for t in (int, float) if t in (annotation, *typing.get_args(annotation))
    ]
    options = {"type": numeric_types[0] if numeric_types else str}
    if annotation is bool:
        options = {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        options["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        options |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)
