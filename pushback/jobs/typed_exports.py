"""Export job: merge CSV files with different headers into one clean layer, inferring a type for each extra column."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pushback.functions.flight import is_complete
from pushback.jobs.archive import QUARANTINE
from pushback.jobs.clean_and_report import RowCounts
from pushback.operators.cleaning import clean
from pushback.operators.csv_lines import (
    EXTRAS_MAP_SQL,
    CsvLines,
    extract_flights,
    extract_rejected_lines,
)
from pushback.operators.extra_columns import (
    describe_extras,
    infer_types,
    expand_extra_columns,
)
from pushback.sources.csv_files import read_lines
from pushback.sources.lake import Dataset, Lake
from pushback.sources.scratch import workspace

logger = logging.getLogger(__name__)

EXPORT_LAYER = Dataset("clean", "flights_exported", "parquet")


def save_layer(lake: Lake, lines: DataFrame) -> RowCounts:
    """Overwrite the export layer and the quarantine table, parsing each line once.

    Column types are inferred from all records, including those dropped during cleaning.
    """
    observation = Observation()
    metrics = (
        F.count_if(F.isnull("reason")).alias("raw"),
        F.count_if(is_complete()).alias("clean"),
    )
    with workspace() as store:
        csv = CsvLines.split(lines, store)
        parsed = store(
            csv.outcomes(EXTRAS_MAP_SQL).observe(
                observation, *metrics, F.count("reason").alias("damaged")
            )
        )
        records = extract_flights(parsed).drop("file_id", "line_no")
        layer = expand_extra_columns(clean(records), infer_types(csv.headers, records))
        lake.write_all(
            {EXPORT_LAYER: layer, QUARANTINE: extract_rejected_lines(parsed)}
        )
    counts = RowCounts(**observation.get)
    logger.info(
        "Read %d raw rows, kept %d clean ones, set aside %d lines",
        counts.raw,
        counts.clean,
        counts.damaged,
    )
    return counts


def run(lake: Lake, raw_path: str) -> RowCounts:
    """Run `save_layer` on the CSV files under `raw_path`."""
    return save_layer(lake, read_lines(lake.spark, raw_path))


def describe_extra_columns(lake: Lake) -> DataFrame:
    """Return one summary row per extra column in the saved layer."""
    return describe_extras(lake.read(EXPORT_LAYER))
