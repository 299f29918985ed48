"""Build a training mix: filter by quality, deduplicate, decontaminate, redact secrets and sample.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mailquarry.llm import stages
from mailquarry.llm.batches import small_batches
from mailquarry.llm.tables import read_corpus
from mailquarry.plans.checkpoints import materialize_with_cleanup, release_checkpoints
from mailquarry.session import build_session
from mailquarry.sources import store

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("ngram_jaccard_join", stages.keep_one_of_each),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("secret_scan", stages.blank_out_secrets),
    ("source_mixing", stages.draw_training_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline stages on the documents in a corpus directory.

    Each stage's output is checkpointed as Parquet in the shared checkpoint directory, so losing an
    executor never recomputes earlier stages. When a stage finishes, its intermediate tables and the
    previous checkpoint are released. The session's original Arrow batch size is restored at the
    end.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    with small_batches(spark):
        for _, stage in STAGES:
            previous, docs = docs, materialize_with_cleanup(
                partial(stage, spark, docs, sf_dir)
            )
            release_checkpoints(previous)
    return docs


def main() -> None:
    """Run the pipeline and publish the training mix as a table."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="where to store the mix")
    args = parser.parse_args()
    print(store.publish(run(build_session(), args.corpus), args.output))


if __name__ == "__main__":
    main()
