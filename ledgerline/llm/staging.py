"""Tables written on the way to a result: for later steps to read, or for a stopped run to go on from."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerline.operators.ranking import ensure_checkpoint_dir
from ledgerline.sources import versions
from ledgerline.sources.tables import on_file_system

Stage = Callable[..., DataFrame]


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the cluster's shared checkpoint folder, and read back.

    Later passes prune columns and skip the work above, and a lost executor costs a re-read, not a
    recomputation. Use it for narrow tables (ids, sizes, signatures), not for texts. The folder is deleted when the
    application ends, since results that are not yet computed may still read it before.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder, file_system = on_file_system(df.sparkSession, path)
    file_system.deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_stages(docs: DataFrame, stages: list[tuple[str, Stage]], root: str, *arguments: str) -> DataFrame:
    """Apply the stages one after the other, each to the written result of the one before, and return the last result.

    A stage takes the session, the documents and ``arguments``.

    Results are kept under ``root`` as versions of one table per stage. A run that was stopped is continued after its
    last finished stage; once all stages are finished, the next run starts from the beginning. A stage's result is
    deleted when the next is written, if this run made it; what a stopped run left behind stays.
    """
    spark = docs.sparkSession
    tables = [f"{root}/{n}-{name.replace(' ', '-')}" for n, (name, _) in enumerate(stages, 1)]
    run = f"run{versions.count_versions(spark, tables[-1]) + 1}"
    finished = [versions.current_version(spark, table, run) for table in tables]
    start = max((n for n, path in enumerate(finished, 1) if path), default=0)
    if start:
        docs = spark.read.parquet(finished[start - 1])
    made = None
    for (_, stage), table in list(zip(stages, tables))[start:]:
        path = versions.new_version(table, run)
        stage(spark, docs, *arguments).write.parquet(path)
        versions.make_current(spark, path)
        docs = spark.read.parquet(path)
        if made:
            folder, file_system = on_file_system(spark, made)
            file_system.delete(folder, True)
        made = path
    return docs
