"""Score streaming purchases with a model that is retrained as labels accumulate."""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskloom.datasets import PURCHASES
from riskloom.functions.numbers import uniform_fraction
from riskloom.models.logistic import LogisticModel, fit_logistic
from riskloom.models.training import prepare_training, training_set
from riskloom.models.validation import as_scores, cross_validate
from riskloom.operators.metrics import classification_metrics
from riskloom.operators.stacking import union_with_label
from riskloom.runtime import SEED, checkpoint
from riskloom.sources import files
from riskloom.sources.schemas import SHOP_PURCHASES
from riskloom.sources.tables import write_table
from riskloom.streaming.deliveries import EnrichedTable
from riskloom.streaming.jobs import StreamJob

VALIDATION_FRACTION = 0.2
# Number of cross-validation folds used to backfill scores for the first model's training rows.
CATCH_UP_FOLDS = 2

_SCORES_SCHEMA = "row_id bigint, class int, model_version int, probability double, prediction int, batch_id bigint"


@dataclass(frozen=True)
class RetrainingState:
    """Champion/challenger state after a batch. Each fit increments the version; a starting model is version 0."""

    champion: int | None = None
    fits: int = 0
    labelled: int = 0
    labelled_at_last_fit: int = 0
    champion_average_precision: float | None = None
    challenger_average_precision: float | None = None


class RetrainAndScore(StreamJob):
    """Scores each batch with the current champion, then uses its labels to train a challenger.

    A purchase is never scored by a model trained on it. Without a ``starting_model``, scores for the
    earliest purchases are backfilled after the first fit, using out-of-fold scores for its training rows.

    A challenger is trained once the labelled row count has grown by ``growth``, so the total training
    cost is a constant multiple of the last fit. It is promoted only if its average precision exceeds
    the champion's on the validation set, which is held out from all training.
    """

    schema = SHOP_PURCHASES

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        ip_ranges_df: DataFrame,
        growth: float = 0.25,
        starting_model: LogisticModel | None = None,
    ):
        super().__init__(spark, source, output)
        self._history = EnrichedTable(
            spark, f"{output}/enriched", ip_ranges_df, by_month=True
        )
        self._growth = growth
        if starting_model and not files.exists(spark, f"{output}/scores"):
            starting_model.save(spark, f"{output}/models/0")
            files.write_json_document(
                spark, self._standing_path(-1), asdict(RetrainingState(champion=0))
            )

    def read(self) -> DataFrame:
        """Return every distinct purchase with its score and the model version that produced it."""
        if not files.is_committed(self.spark, f"{self.output}/caught_up"):
            return self._table("scores")
        return (
            self._table("scores")
            .filter("model_version IS NOT NULL")
            .unionByName(self._table("caught_up"))
        )

    def standing(self, batch_id: int) -> RetrainingState:
        """Load the retraining state saved after a completed batch."""
        return RetrainingState(
            **(
                files.read_json_document(self.spark, self._standing_path(batch_id))
                or {}
            )
        )

    def model(self, version: int) -> LogisticModel:
        return LogisticModel.load(self.spark, f"{self.output}/models/{version}")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCORES_SCHEMA).parquet(f"{self.output}/{name}")

    def _standing_path(self, batch_id: int) -> str:
        return f"{self.output}/standings/{batch_id}.json"

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A retry starts from the previous batch's state and keeps committed scores."""
        state = self.standing(batch_id - 1)
        new_purchases = self._history.log.unseen(batch_df)
        if not files.is_committed(
            self.spark, f"{self.output}/scores/batch_id={batch_id}"
        ):
            write_table(
                self._score(new_purchases.frame, state.champion),
                f"{self.output}/scores",
                f"batch_id={batch_id}",
            )
        self._history.log.append(new_purchases)

        labelled_count = (
            self._table("scores")
            .filter(F.col("batch_id") == batch_id)
            .filter("class IS NOT NULL")
            .count()
        )
        state = replace(state, labelled=state.labelled + labelled_count)
        if state.labelled > (1 + self._growth) * state.labelled_at_last_fit:
            state = self._challenge(state)
        files.write_json_document(
            self.spark, self._standing_path(batch_id), asdict(state)
        )

    def _score(self, purchases_df: DataFrame, version: int | None) -> DataFrame:
        if version is None:
            scored_df = purchases_df.selectExpr(
                "*", "double(NULL) AS probability", "int(NULL) AS prediction"
            )
        else:
            scored_df = self.model(version).score(purchases_df)
        model_version = F.lit(version).cast("int").alias("model_version")
        return scored_df.select(
            "row_id", "class", model_version, "probability", "prediction"
        )

    def _score_waiting(self, train_df: DataFrame, version: int) -> None:
        """Backfill scores for the whole history, which is unscored until the first fit."""
        held_out_df = self._score(
            self._history.read().join(train_df, "row_id", "anti"), version
        )
        out_of_fold_df = cross_validate(
            train_df, PURCHASES, {version: fit_logistic}, CATCH_UP_FOLDS
        )
        scored_df = held_out_df.unionByName(
            out_of_fold_df.withColumnRenamed("candidate", "model_version").drop("fold")
        )
        write_table(
            scored_df.join(
                self._table("scores").select("row_id", "batch_id"), "row_id"
            ),
            self.output,
            "caught_up",
        )

    def _challenge(self, state: RetrainingState) -> RetrainingState:
        is_validation = (
            uniform_fraction("row_id", "validation", SEED) < VALIDATION_FRACTION
        )
        labelled_df = checkpoint(
            training_set(self._history.read(), PURCHASES).withColumn(
                "validates", is_validation
            )
        )
        has_enough_rows = F.col("validates") | (F.col("count") >= CATCH_UP_FOLDS)
        splits_have_both_classes = (
            labelled_df.groupBy("validates", "class")
            .count()
            .filter(has_enough_rows)
            .count()
            == 4
        )
        if not splits_have_both_classes:
            return state

        challenger_version = state.fits + 1
        training_data = prepare_training(labelled_df.filter("NOT validates"), PURCHASES)
        models = {challenger_version: fit_logistic(training_data)}
        models[challenger_version].save(
            self.spark, f"{self.output}/models/{challenger_version}"
        )
        if state.champion is None:
            self._score_waiting(labelled_df.filter("NOT validates"), challenger_version)
        else:
            models[state.champion] = self.model(state.champion)

        scores = {
            version: as_scores(model.score(labelled_df.filter("validates")))
            for version, model in models.items()
        }
        metrics = classification_metrics(
            union_with_label(scores, "version"), ["version"]
        ).collect()
        average_precisions = {row.version: row.average_precision for row in metrics}
        return replace(
            state,
            champion=max(sorted(average_precisions), key=average_precisions.get),
            fits=challenger_version,
            labelled_at_last_fit=state.labelled,
            champion_average_precision=max(average_precisions.values()),
            challenger_average_precision=average_precisions[challenger_version],
        )
