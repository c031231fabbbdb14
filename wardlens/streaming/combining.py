"""Deduplicate redelivered messages in a stream.

Spark combines rows map-side before a streaming aggregation, but not before deduplication. All
copies of a frequently redelivered message would be shuffled to one task, so each task first
deduplicates locally to limit skew.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, regardless of how late the duplicates arrive."""

    @pandas_udf("boolean")
    def is_first_in_batch(message_ids: pd.Series) -> pd.Series:
        return ~message_ids.duplicated()

    prefiltered_df = messages_df.where(
        is_first_in_batch.asNondeterministic()("message_id")
    )
    return prefiltered_df.dropDuplicates(["message_id"])
