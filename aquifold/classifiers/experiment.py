"""Many fits over one table.

Each row belongs to one `part`, such as a fold, and a fit names the parts that it trains on and those that it is scored
on. So hold-out tests, cross-validation and learning curves all have one form, and none of them copies the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquifold.columns import FEATURES, MEASURES, SEED
from aquifold.functions.arithmetic import bucketize
from aquifold.kernels.kdtree import Distance
from aquifold.operators.medians import Median, exact_median
from aquifold.operators.oversampling import Growth, synthetic_rows
from aquifold.operators.ranks import values_at_ranks
from aquifold.operators.rows import drop_null_rows
from aquifold.operators.scaling import Scaling
from aquifold.operators.splits import (
    CURVE_FOLDS,
    TUNING_FOLDS,
    ordered_folds,
    shuffled_folds,
    stratified_split,
)
from aquifold.runtime import create_local_table, pin

LABELS = (0, 1)
TEST_SPLIT_ID = TUNING_FOLDS

# The training sizes of a learning curve, in thousandths of the rows outside the first fold.
LEARNING_CURVE_PER_MILLE = (100, 325, 550, 775, 1000)


def build_scarcity_examples(
    resources: DataFrame, median: Median | None = None
) -> DataFrame:
    """The complete rows as (row_id, features, label), labelled against the median per_capita of the whole table."""
    label = (median or exact_median(resources, "per_capita")).label("per_capita")
    return drop_null_rows(resources, MEASURES).select(
        "row_id", *FEATURES, label.alias("label")
    )


def build_shortage_examples(resources: DataFrame) -> DataFrame:
    """The rows with both features as (row_id, features, label), labelled by a declared shortage of 0 or 1."""
    declared = drop_null_rows(resources, FEATURES).filter(
        F.col("shortage").isin(*LABELS)
    )
    return declared.select("row_id", *FEATURES, F.col("shortage").alias("label"))


@dataclass(frozen=True)
class Fit:
    """The parts that one model trains on and is scored on, and the fold that it leaves out."""

    train: tuple[int, ...]
    scored: tuple[int, ...] = ()
    fold: int | None = None
    scaling: Scaling | None = None


@dataclass(frozen=True)
class Experiment:
    """Rows of (row_id, part, label, features) with labels 0 and 1, and the fits to run on them."""

    rows: DataFrame
    features: tuple[str, ...]
    fits: tuple[Fit, ...]
    sizes: Mapping[tuple[int, int], int]
    seed: int = SEED

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        fits: Sequence[Fit],
        seed: int = SEED,
        scale_on_all: bool = False,
        kind: str = "double",
    ) -> Experiment:
        """Pin the rows, measure each part once, and from that give every fit the scaling of its own training rows.

        The features are cast to `kind`. Trees also take bigint, which keeps all digits of integers beyond 2^53.
        """
        rows = pin(
            rows.select(
                "row_id",
                "part",
                "label",
                *[F.col(name).cast(kind) for name in features],
            )
        )
        ends = [
            F.array(*map(end, features)).alias(end.__name__) for end in (F.min, F.max)
        ]
        parts = rows.groupBy(
            "part", F.when(F.col("label").isin(*LABELS), F.col("label")).alias("label")
        )
        measured = parts.agg(F.count("*").alias("rows"), *ends).collect()
        if any(part.label is None for part in measured):
            raise ValueError("labels must be 0 or 1")

        def scaling(fit: Fit) -> Scaling:
            used = [part for part in measured if scale_on_all or part.part in fit.train]
            lows = map(min, zip(*(part.min for part in used)))
            highs = map(max, zip(*(part.max for part in used)))
            return Scaling(
                dict.fromkeys(features, (0.0, 0.0))
                | dict(zip(features, zip(lows, highs)))
            )

        sizes = {(part.part, part.label): part.rows for part in measured}
        return cls(
            rows,
            tuple(features),
            tuple(replace(fit, scaling=scaling(fit)) for fit in fits),
            sizes,
            seed,
        )

    @property
    def spark(self) -> SparkSession:
        """The session that the rows belong to."""
        return self.rows.sparkSession

    @property
    def only_fit(self) -> Fit:
        """The fit of an experiment that has just one."""
        if len(self.fits) != 1:
            raise ValueError(
                f"expected an experiment with one fit, not {len(self.fits)}"
            )
        return self.fits[0]

    def count(self, parts: Sequence[int], labels: Sequence[int] = LABELS) -> int:
        """The number of rows in some parts."""
        return sum(
            self.sizes.get((part, label), 0) for part in parts for label in labels
        )

    def real_training_rows(self, fit: Fit) -> int:
        """The number of a fit's training rows that are not synthetic."""
        return self.count([part for part in fit.train if part >= 0])

    def rows_in(self, parts: Sequence[int]) -> DataFrame:
        """The rows of some parts."""
        return self.rows.filter(F.col("part").isin(sorted(parts)))

    def training_rows(self) -> DataFrame:
        """The rows that any of the fits trains on."""
        return self.rows_in({part for fit in self.fits for part in fit.train})

    def roles(self) -> DataFrame:
        """A broadcast table of (part, fit, trains, scored), to join rows or their aggregates to their fits."""
        entries = [
            (part, index, part in fit.train, part in fit.scored)
            for index, fit in enumerate(self.fits)
            for part in {*fit.train, *fit.scored}
        ]
        return F.broadcast(
            create_local_table(
                self.spark, entries, "part int, fit int, trains boolean, scored boolean"
            )
        )

    def folds(self) -> Experiment:
        """Just the fits that leave out a fold with rows."""
        return replace(
            self,
            fits=tuple(
                fit
                for fit in self.fits
                if fit.fold is not None and self.count(fit.scored)
            ),
        )

    def final(self) -> Experiment:
        """Just the fit that trains on all folds."""
        return replace(self, fits=tuple(fit for fit in self.fits if fit.fold is None))

    def oversampled(self) -> Experiment:
        """Give each fit a negative part of its own with the synthetic rows that balance its classes.

        They are made from that fit's training rows alone and are never scored, so nothing leaks into a test.
        """
        fits = list(self.fits)
        sizes = dict(self.sizes)
        growths = []
        additions = []
        for index, fit in enumerate(self.fits):
            (fewer, label), (more, _) = sorted(
                (self.count(fit.train, [label]), label) for label in LABELS
            )
            if 0 < fewer < more:
                part = -1 - index
                additions.append((len(growths), part, label))
                minority = tuple(real * len(LABELS) + label for real in fit.train)
                growths.append(
                    Growth(minority, Distance(fit.scaling.spans), fewer, more - fewer)
                )
                fits[index], sizes[part, label] = (
                    replace(fit, train=(*fit.train, part)),
                    more - fewer,
                )
        if not growths:
            return self
        by_class = self.rows.withColumn(
            "part", F.col("part") * len(LABELS) + F.col("label")
        )
        made = synthetic_rows(
            by_class, self.features, growths, seed=self.seed
        ).withColumnRenamed("point_id", "row_id")
        placed = made.join(
            F.broadcast(
                create_local_table(
                    self.spark, additions, "growth int, part int, label int"
                )
            ),
            "growth",
        )
        rows = self.rows.union(pin(placed.select(*self.rows.columns)))
        return replace(self, rows=rows, fits=tuple(fits), sizes=sizes)


def build_full_data_experiment(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    kind: str = "double",
) -> Experiment:
    """One fit that trains on every row and is scored on the same rows."""
    return Experiment.of(
        examples.withColumn("part", F.lit(0)),
        features,
        [Fit((0,), (0,))],
        seed,
        kind=kind,
    )


def _build_fold_specs(folds: int) -> list[Fit]:
    return [
        Fit(tuple(part for part in range(folds) if part != fold), (fold,), fold)
        for fold in range(folds)
    ]


def build_cross_validation_experiment(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    folds: int = TUNING_FOLDS,
    seed: int = SEED,
) -> Experiment:
    """A fit for each shuffled stratified fold, and a final one on all rows."""
    rows = shuffled_folds(examples, "label", folds, seed=seed).withColumnRenamed(
        "fold", "part"
    )
    return Experiment.of(
        rows, features, [*_build_fold_specs(folds), Fit(tuple(range(folds)))], seed
    )


def build_holdout_experiment(
    examples: DataFrame, features: Sequence[str] = FEATURES, seed: int = SEED
) -> Experiment:
    """Set a stratified fifth aside as TEST_PART: a fit for each fold of the rest, and a final one that is tested."""
    rows = stratified_split(examples, "label", seed=seed).withColumn(
        "part", F.coalesce("fold", F.lit(TEST_SPLIT_ID))
    )
    return Experiment.of(
        rows,
        features,
        [
            *_build_fold_specs(TUNING_FOLDS),
            Fit(tuple(range(TEST_SPLIT_ID)), (TEST_SPLIT_ID,)),
        ],
        seed,
    )


def build_learning_curve_experiment(
    examples: DataFrame,
    features: Sequence[str] = FEATURES,
    folds: int = CURVE_FOLDS,
    seed: int = SEED,
) -> Experiment:
    """For each ordered stratified fold, fits on ever more of the other rows, taken by rising row_id.

    Each is scored on its own training rows and on the fold. The last row_id of every training set cuts the table into
    stretches, and a part is the rows of one fold in one stretch.
    """
    folded = ordered_folds(examples, "label", folds)
    last_ids = _get_training_cutoff_ids(folded, folds)
    cuts = sorted({last for ids in last_ids.values() for last in ids})
    stretch = bucketize("row_id", [cut + 1 for cut in cuts])
    rows = folded.withColumn("part", stretch * folds + F.col("fold"))
    measured = Experiment.of(rows, features, [Fit(())], seed, scale_on_all=True)
    parts = sorted({part for part, _ in measured.sizes})

    fits = []
    for fold in sorted({part % folds for part in parts}):
        tested = tuple(part for part in parts if part % folds == fold)
        for last in last_ids.get(fold, ()):
            train = tuple(
                part
                for part in parts
                if part % folds != fold and part // folds <= cuts.index(last)
            )
            fits.append(Fit(train, train + tested, fold, measured.only_fit.scaling))
    return replace(measured, fits=tuple(fits))


def _get_training_cutoff_ids(folded: DataFrame, folds: int) -> dict[int, list[int]]:
    """For each fold that is left out, the row_id with which each of its training sets ends."""

    def last_ranks(available: dict[int, int]) -> dict[int, list[int]]:
        sizes = {
            available.get(0, 0) * share // 1000 for share in LEARNING_CURVE_PER_MILLE
        }
        return dict.fromkeys(available, sorted(size - 1 for size in sizes if size))

    others = folded.withColumn(
        "left_out", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))
    ).filter("left_out != fold")
    return {
        fold: found.values
        for fold, found in values_at_ranks(
            others, "left_out", "row_id", last_ranks
        ).items()
    }
