import json
import os
import shutil
from pathlib import Path

import pytest

from mailquarry import cli
from mailquarry.llm.jobs import COMMANDS
from mailquarry.llm.quality_classifier import fit_quality_model, score_quality
from mailquarry.sources import store
from tests.support import rows, write_parquet


@pytest.fixture
def run(spark, tiny_archive, tmp_path):
    """Return a function that runs CLI commands and loads the last command's output.

    ``IN`` expands to the corpus directory and ``OUT`` to a temporary directory.
    """

    def run_commands(*commands: str):
        for command in commands:
            argv = [
                arg.replace("IN", tiny_archive).replace("OUT", str(tmp_path))
                for arg in command.split()
            ]
            cli.main(argv, COMMANDS)
        return store.load(spark, argv[-1])

    return run_commands


def test_chained_jobs_read_upstream_output(run, tmp_path):
    recipe = {
        "levels": [{"column": "lang_pred", "weights": {"de": 1}, "default": 0}],
        "total_tokens": 3000,
    }
    (tmp_path / "recipe.json").write_text(json.dumps(recipe))
    (tmp_path / "pieces.txt").write_text("der\ndie\n##s\n")
    mix = run(
        "clean-lines IN/documents.parquet --save OUT/clean",
        "redact-secrets OUT/clean --save OUT/safe",
        "learn-languages OUT/safe OUT/languages",
        "label-languages OUT/languages OUT/safe --save OUT/labelled",
        "count-tokens OUT/labelled OUT/pieces.txt --save OUT/counted",
        "mix-sources OUT/counted OUT/recipe.json --save OUT/mix",
    )
    ((language, total_tokens),) = rows(mix.groupBy("lang_pred").sum("n_tokens"))
    assert language == "de" and 1000 < total_tokens <= 3000


def test_saved_classifier_scores_match_in_memory_model(spark, tiny_archive, run):
    scored = run(
        "learn-quality IN/documents.parquet IN/labels.parquet OUT/model",
        "score-quality OUT/model IN/documents.parquet --save OUT/scored",
    )
    docs, labels = (
        spark.read.parquet(f"{tiny_archive}/{t}.parquet")
        for t in ("documents", "labels")
    )
    assert rows(scored) == rows(score_quality(docs, fit_quality_model(docs, labels)))


def test_url_filter_output_is_archived_and_read_by_prefix(
    spark, tiny_archive, run, tmp_path
):
    write_parquet(
        tmp_path / "sites",
        "host STRING, path STRING, verdict STRING",
        [("org", "/", "block")],
    )
    records = run(
        "filter-urls IN/pages.parquet OUT/sites --save OUT/judged",
        "archive-pages OUT/judged OUT/crawl",
        "read-archive OUT/crawl --url-prefix https://m. --save OUT/records",
    )
    pages = spark.read.parquet(f"{tiny_archive}/pages.parquet").filter(
        "url LIKE 'https://m.%'"
    )
    assert (
        rows(records.selectExpr("url", "string(payload)"))
        == rows(pages.drop("page_id"))
        != []
    )


def test_stored_tokens_are_fetched_by_span(run, tmp_path):
    shutil.copy(
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tmp_path / "words.json"
    )
    stored = run(
        "write-tokens IN/documents.parquet OUT/words.json 2 OUT/tokens --by-words",
        "read-tokens OUT/tokens --save OUT/documents",
    )
    stored.selectExpr("start", "n_tokens AS length").write.parquet(
        str(tmp_path / "spans")
    )
    fetched = run("read-token-spans OUT/tokens OUT/spans --save OUT/fetched")
    assert rows(fetched) == rows(stored.drop("doc_id")) != []


def test_mines_negatives_for_anchors_matching_predicate(run):
    mined = run(
        "mine-negatives IN/embeddings.parquet vec_id=7 --positives 2 --save OUT/mined"
    )
    assert rows(mined.groupBy("anchor_id").count()) == [(7, 20)]
