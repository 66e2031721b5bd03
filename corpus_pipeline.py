"""Build training data shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the input directory. Its output is
materialized to shared storage before the next stage starts, so losing an executor only reruns one task.
See ``worksledger.llm`` for the handling of nulls, duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p, octet_length

from worksledger.llm import decontamination, mixing, quality, sharding, simhash
from worksledger.llm.queries import SHARDS, SOURCE_WEIGHTS, build_toxicity_lexicon
from worksledger.session import build_session
from worksledger.sources.scratch import create_scratch_folder, stored
from worksledger.sources.tables import read_with_inferred_schema


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy. Null, empty and toxic texts are dropped."""
    return quality.drop_rejected(docs, lexicon=build_toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and SimHash near duplicates, keeping the row with the lowest ID per group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the benchmark in ``sf_dir``. An empty benchmark drops nothing."""
    return decontamination.drop_contaminated(
        docs, read_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, preserving the total word count.

    A document can appear up to three times, and every copy keeps the original ID.
    """
    sizes = mixing.measure_documents(docs)
    return mixing.sample_mix(
        docs,
        mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard by language and length, adding the size, shard and slot to every row, including duplicates."""
    return sharding.assign_shards(
        docs, ["lang", log1p(octet_length("text"))], shards=SHARDS
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. At most two stage outputs are stored at a time."""
    docs = read_with_inferred_schema(spark, sf_dir, "documents", spread=True)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        docs = stored(stage(spark, docs, sf_dir), stage_dir)
        if previous_dir is not None:
            previous_dir.discard()
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into shards of training data."
    )
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument("out", help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session("corpus-pipeline"), args.data), args.out)


if __name__ == "__main__":
    main()
