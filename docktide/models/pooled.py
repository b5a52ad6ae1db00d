"""A single model pooled across all stations, saved with the metadata required for scoring."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from docktide.models.inputs import Learner, ModelInputs, Regressor
from docktide.models.network import Network
from docktide.models.trees import Boosting, Forest, StagedBoosting
from docktide.operators.features import STATION_ID, Scaling
from docktide.schemas import INT, STRING, require_columns, build_schema
from docktide.storage import broadcast_if_small, read_json, write_json, write_table

MANIFEST_FILE = "model.json"
PARAMETERS_FOLDER = "parameters"
STATIONS_FOLDER = "station_numbers"
STATION_ID_SCHEMA = build_schema(station=STRING, station_id=INT)
LEARNERS = {cls.__name__: cls for cls in (Boosting, StagedBoosting, Forest, Network)}


def with_station_ids(df: DataFrame, station_numbers: DataFrame) -> DataFrame:
    """Left join ``station_id`` from the lookup table. Models treat unknown stations (null ID) as an average station."""
    return df.drop(STATION_ID).join(station_numbers, "station", "left")


@dataclass(frozen=True)
class PooledModel:
    """A fitted regressor with its hyperparameters, feature order, training statistics and station ID lookup."""

    learner: Learner
    inputs: ModelInputs
    station_numbers: DataFrame
    regressor: Regressor

    @classmethod
    def train(
        cls,
        learner: Learner,
        train: DataFrame,
        features: tuple[str, ...],
        station_numbers: DataFrame,
        folder: str,
    ) -> "PooledModel":
        """Fit a model and save it to ``folder``. The manifest is written last and acts as the completion marker."""
        spark = train.sparkSession
        write_json(spark, f"{folder}/{MANIFEST_FILE}", None)
        lookup_df = broadcast_if_small(
            write_table(station_numbers, f"{folder}/{STATIONS_FOLDER}")
        )
        indexed_df = with_station_ids(train, lookup_df)
        inputs = ModelInputs.fit(indexed_df, features)
        regressor = learner.fit(indexed_df, inputs, f"{folder}/{PARAMETERS_FOLDER}")
        manifest = {
            "learner": type(learner).__name__,
            "settings": asdict(learner),
            **asdict(inputs),
        }
        write_json(spark, f"{folder}/{MANIFEST_FILE}", manifest)
        return cls(learner, inputs, lookup_df, regressor)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PooledModel":
        """Load a saved model of any family. Raise ``FileNotFoundError`` if the model is missing or incomplete."""
        manifest = read_json(spark, f"{folder}/{MANIFEST_FILE}")
        if manifest is None:
            raise FileNotFoundError(f"No finished model in {folder}")
        learner = LEARNERS[manifest["learner"]](**manifest["settings"])
        inputs = ModelInputs(
            tuple(manifest["features"]), Scaling(**manifest["scaling"])
        )
        lookup_df = broadcast_if_small(
            spark.read.schema(STATION_ID_SCHEMA).parquet(f"{folder}/{STATIONS_FOLDER}")
        )
        return cls(
            learner,
            inputs,
            lookup_df,
            learner.load(spark, inputs, f"{folder}/{PARAMETERS_FOLDER}"),
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return read_json(spark, f"{folder}/{MANIFEST_FILE}") is not None

    def predict(self, panel: DataFrame) -> DataFrame:
        """Add a ``y_pred`` column to the panel. Each prediction depends only on its own row and the model."""
        require_columns(
            panel,
            ["station", *(name for name in self.inputs.features if name != STATION_ID)],
        )
        return self.regressor.predict(
            with_station_ids(panel, self.station_numbers)
        ).drop(STATION_ID)
