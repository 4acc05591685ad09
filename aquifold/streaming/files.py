"""Ingest resource files as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aquifold.columns import MEASURES
from aquifold.operators.rows import summed_by
from aquifold.operators.validation import validate_lines, summarise_line_outcomes
from aquifold.runtime import cached, run_concurrently
from aquifold.sources.lines import numbered, with_headers_marked
from aquifold.sources.outputs import Outputs
from aquifold.streaming.job import StreamJob

_RESOURCES_SCHEMA = "file_name string, entity string, annual bigint, per_capita bigint, population bigint"
_REJECTS_SCHEMA = "file_name string, line_text string, reason string, bad_field string"
_FILE_SUMMARY_SCHEMA = "file_name string, accepted bigint, too_few_fields bigint, not_numeric bigint, annual_sum decimal(38,0)"


class FileIngest(StreamJob):
    """Appends valid lines to `resources` and invalid lines to `rejects`, and keeps a per-file summary in `tally`."""

    name = "file_ingest"

    def __init__(self, outputs: Outputs):
        super().__init__(outputs)
        self.resources = self.outputs.incremental("resources", _RESOURCES_SCHEMA)
        self.rejects = self.outputs.incremental("rejects", _REJECTS_SCHEMA)
        self.tally = self.outputs.incremental(
            "tally", _FILE_SUMMARY_SCHEMA, partial(summed_by, keys=["file_name"])
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Validate a micro-batch and write its accepted lines, rejected lines and per-file summary.

        A micro-batch contains whole files, so headers can be detected here. They are flagged rather than dropped, so
        every file appears in the summary.
        """
        with cached(validate_lines(numbered(batch_df))) as validated_df:
            reason = F.when(F.col("is_header"), "header").otherwise(F.col("reason"))
            lines = with_headers_marked(validated_df).withColumn("reason", reason)
            accepted = lines.filter(F.col("reason").isNull()).select(
                "file_name", "entity", *MEASURES
            )
            rejected = lines.filter(F.col("reason") != "header").select(
                "file_name", "line_text", "reason", "bad_field"
            )
            write_jobs = {
                "resources": partial(self.resources.apply, batch_id, accepted),
                "rejects": partial(self.rejects.apply, batch_id, rejected),
                "tally": partial(
                    self.tally.apply, batch_id, summarise_line_outcomes(lines)
                ),
            }
            run_concurrently(self.outputs.spark, write_jobs)

    def read(self) -> DataFrame:
        return self.tally.read()
