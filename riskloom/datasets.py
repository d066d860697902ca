"""Labels, features and random forest hyperparameters for the two modelled datasets."""

from dataclasses import dataclass

from riskloom.sources.schemas import CARD_MEASURES


@dataclass(frozen=True)
class ForestParams:
    """Random forest hyperparameters. A ``max_depth`` of None uses the maximum depth Spark supports."""

    n_estimators: int
    max_depth: int | None
    min_samples_leaf: int


@dataclass(frozen=True)
class Dataset:
    """Feature columns and default forest hyperparameters for a table with ``row_id`` and ``class``."""

    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    forest: ForestParams

    @property
    def inputs(self) -> tuple[str, ...]:
        return self.numeric + self.categorical


DEEP_FOREST = ForestParams(n_estimators=200, max_depth=None, min_samples_leaf=1)
PRUNED_FOREST = ForestParams(n_estimators=300, max_depth=16, min_samples_leaf=3)
FOREST_CANDIDATES = (DEEP_FOREST, PRUNED_FOREST)

PURCHASES = Dataset(
    name="fraud_data",
    numeric=("purchase_value", "age", "time_since_signup_hours", "hour_of_day"),
    categorical=("day_of_week", "country", "source", "browser", "sex"),
    forest=PRUNED_FOREST,
)
CARDS = Dataset(
    name="creditcard", numeric=CARD_MEASURES, categorical=(), forest=DEEP_FOREST
)
DATASETS = (PURCHASES, CARDS)
