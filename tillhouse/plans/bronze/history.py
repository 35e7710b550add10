"""Bootstrap a warehouse from existing bronze tables."""

from collections.abc import Sequence

from pyspark.sql import functions as F

from tillhouse.operators.keyed import union_all
from tillhouse.plans.bronze.load import LAST_BATCH_ID, get_bronze_schema
from tillhouse.sources.feeds import BronzeTable
from tillhouse.sources.tables import get_table_locations
from tillhouse.storage.warehouse import Warehouse


def shallow_clone_history(
    warehouse: Warehouse,
    data_dir: str,
    tables: Sequence[BronzeTable],
    copy: bool = False,
) -> None:
    """Create each table missing from the warehouse as a shallow clone of the one in ``data_dir``.

    Source files are referenced in place and never modified, so no data is copied unless ``copy``
    is set. New batch IDs are assigned after the highest one in the history.
    """
    with warehouse.commit() as commit:
        missing_tables = [
            table for table in tables if table.stored_name not in commit.tables
        ]
        for table in missing_tables:
            locations = get_table_locations(
                warehouse.spark, data_dir, table.stored_name
            )
            commit.adopt(table.stored_name, get_bronze_schema(table), locations)
            if copy:
                commit.replace(table.stored_name, commit.read(table.stored_name))
        if missing_tables:
            batch_ids = union_all(
                [commit.read(t.stored_name).select("batch_id") for t in missing_tables]
            )
            max_batch_id = batch_ids.agg(F.max("batch_id")).first()[0] or 0
            commit.marks[LAST_BATCH_ID] = max(
                max_batch_id, commit.marks.get(LAST_BATCH_ID, 0)
            )
