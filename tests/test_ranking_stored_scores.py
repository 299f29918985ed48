"""Stored scores are ranked in tasks of bounded size, regardless of the input file count."""

from pyspark.sql.functions import spark_partition_id

from mailquarry.operators import keywords, tfidf
from tests.support import final_plan, rows, write_parquet


def test_single_file_scores_are_repartitioned_before_sorting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keywords, "_SCORES_PER_TASK", 500)
    scores = [(f"m{m}", f"t{t}", float(t)) for m in range(300) for t in range(20)]
    scores_df = spark.read.parquet(
        write_parquet(tmp_path / "scores", tfidf.SCORES_SCHEMA, scores)
    )
    top_df = keywords.top_terms(scores_df)
    assert rows(top_df) == sorted(
        (*score, 20 - score[2]) for score in scores if score[2] >= 10
    )
    assert top_df.select(spark_partition_id()).distinct().count() >= 12
    assert "Sort" not in final_plan(top_df).partition("Exchange")[2]
