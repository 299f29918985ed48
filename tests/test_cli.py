import pytest

from mailquarry import cli
from mailquarry.operators.classification import learn_authors
from mailquarry.queries.parameters import AUTHOR, AUTHOR_PREFIX, SIGNATURE
from mailquarry.sources import store
from mailquarry.sources.tables import table_location
from tests.support import rows


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert command in capsys.readouterr().out


def test_train_then_generate_and_score(spark, awkward_archive, tmp_path):
    model_path, generated_path, scores_path = (
        str(tmp_path / name) for name in ("model", "generated", "scored")
    )
    json_path, prompts_path, candidates_path = (
        table_location(awkward_archive, table)
        for table in ("mail_json", "sentence_prompts", "candidate_sentences")
    )
    cli.main(["train-from-json", json_path, AUTHOR_PREFIX, SIGNATURE, model_path])
    cli.main(
        [
            "generate-random",
            model_path,
            prompts_path,
            "7",
            "--max-words",
            "2",
            "--save",
            generated_path,
        ]
    )
    cli.main(["score-sentences", model_path, candidates_path, "--save", scores_path])
    assert store.load(spark, generated_path).selectExpr(
        "count(*)", "max(n_words)"
    ).first() == (17, 2)
    assert store.load(spark, scores_path).count() == 10


def test_saved_classifier_matches_newly_trained_classifier(
    spark, awkward_archive, tmp_path
):
    classifier_path = str(tmp_path / "classifier")
    predictions_path = str(tmp_path / "labelled")
    mail_path = table_location(awkward_archive, "mail_records")
    cli.main(["learn-authors", mail_path, classifier_path, "--authors", "3"])
    cli.main(["label-mail", classifier_path, mail_path, "--save", predictions_path])
    mail_df = spark.read.parquet(mail_path)
    assert rows(store.load(spark, predictions_path)) == rows(
        learn_authors(mail_df, 3).predict(mail_df)
    )


@pytest.mark.parametrize(
    ("arguments", "printed"),
    [
        (
            "digest {}/mail_records.parquet fbi investigation --zone Asia/Tokyo",
            "onlyhere",
        ),
        (
            "rank-searches {}/mail_records.parquet {}/search_requests.parquet --results 1",
            "score",
        ),
        ("suggest-spellings {}/mail_records.parquet {}/term_probes.parquet", "price"),
        ("find-clusters {}/mail_records.parquet 3", "cluster_id"),
        ("find-topics {}/mail_records.parquet 3", "main_topic"),
    ],
)
def test_job_prints_result(spark, awkward_archive, capsys, arguments, printed):
    cli.main([argument.format(awkward_archive) for argument in arguments.split()])
    assert printed in capsys.readouterr().out


def test_saved_topic_model_lists_keywords_and_infers_topics_for_new_mail(
    spark, awkward_archive, tmp_path, capsys
):
    model_path = str(tmp_path / "model")
    cli.main(
        [
            "learn-topics",
            table_location(awkward_archive, "mail_records"),
            model_path,
            "2",
        ]
    )
    cli.main(["topic-keywords", model_path, "--terms", "1"])
    cli.main(
        ["topic-mixes", model_path, table_location(awkward_archive, "mail_arrivals")]
    )
    stdout = capsys.readouterr().out
    assert "topic_id" in stdout and "n2" in stdout


def test_parses_numeric_options():
    args = cli.build_parser().parse_args(
        ["drill-down", "mail", "out", "--folder-count", "3"]
    )
    assert (args.folder_count, args.user) == (3, None)


def test_query_prints_rows(spark, awkward_archive, capsys):
    cli.main(["query", "top_senders", awkward_archive])
    assert AUTHOR in capsys.readouterr().out
    with pytest.raises(SystemExit, match="top_senders"):
        cli.main(["query", "nonsense", awkward_archive])
