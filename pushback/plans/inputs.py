"""Shared helpers that load and prepare query inputs."""

from pyspark.sql import DataFrame, SparkSession

from pushback.model.log_odds import DelayModel, fit
from pushback.model.training import make_examples
from pushback.operators.cleaning import clean
from pushback.operators.splits import TRAIN, filter_by_split
from pushback.sources.lake import Dataset, Lake
from pushback.sources.tables import read_table


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete flight records with their delay label and cause."""
    return clean(read_table(spark, data_dir, "flights"))


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean flights with their features and split assignment."""
    return make_examples(read_clean(spark, data_dir))


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean flights in the training split, with their features."""
    return filter_by_split(read_examples(spark, data_dir), TRAIN)


def fit_model_and_read_splits(
    spark: SparkSession, data_dir: str, *splits: str
) -> tuple[DelayModel, DataFrame]:
    """Fit a model on the training split and return it with the examples in the given splits."""
    examples = read_examples(spark, data_dir)
    return fit(filter_by_split(examples, TRAIN)), filter_by_split(examples, *splits)


def read_scored(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    """Score the examples in the given splits with a model fitted on the training split."""
    model, examples = fit_model_and_read_splits(spark, data_dir, *splits)
    return model.score(examples)


def save_and_reload(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Write `df` to `dataset` in a scratch lake and read it back."""
    lake = Lake.scratch(df.sparkSession)
    lake.write(dataset, df)
    return lake.read(dataset)
