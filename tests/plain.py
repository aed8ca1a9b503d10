"""Pure-Python reference implementations of the cleaning rules and delay model, independent of the library."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from hashlib import md5
from statistics import fmean

DELAY_CAUSE_COLUMNS = {
    "Carrier": "delay_due_carrier",
    "Weather": "delay_due_weather",
    "NAS": "delay_due_nas",
    "Security": "delay_due_security",
    "Late Aircraft": "delay_due_late_aircraft",
}
REQUIRED_COLUMNS = ("dep_delay", "arr_delay", "origin", "dest", "airline_code")


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object]
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def complete(rows: Iterable[dict]) -> list[dict]:
    return [
        row for row in rows if all(row[name] is not None for name in REQUIRED_COLUMNS)
    ]


def is_late(row: dict) -> bool:
    return (row["dep_delay"] or 0) > 15


def count_late(rows: Iterable[dict]) -> int:
    return sum(map(is_late, rows))


def bucket(row: dict) -> int:
    return int(md5(f"42:{row['flight_id']}".encode()).hexdigest()[:8], 16) % 10_000


def split(row: dict) -> str:
    return (
        "train"
        if bucket(row) < 7000
        else "validation" if bucket(row) < 8500 else "test"
    )


def keys(row: dict) -> dict[str, tuple]:
    """Return a flight's lookup key for each of the twelve features."""
    airline = row["airline_code"]
    origin = row["origin"]
    dest = row["dest"]
    flight_date = row["fl_date"]
    hour = None if row["crs_dep_time"] is None else int(row["crs_dep_time"] / 100)
    dist_bucket = None if row["distance"] is None else int((row["distance"] - 1) / 500)
    month, weekday = (
        (flight_date.month, flight_date.isoweekday() % 7 + 1)
        if flight_date
        else (None, None)
    )
    return {
        "airline": (airline,),
        "route": (origin, dest),
        "hour": (hour,),
        "month": (month,),
        "dow": (weekday,),
        "dist": (dist_bucket,),
        "origin": (origin,),
        "dest": (dest,),
        "airline_hour": (airline, hour),
        "origin_hour": (origin, hour),
        "route_month": (origin, dest, month),
        "airline_dow": (airline, weekday),
    }


def logit(rate: float) -> float:
    return math.log(rate / (1 - rate))


class ReferenceModel:
    def __init__(self, train_rows: list[dict], strength: int = 50):
        self.rate = count_late(train_rows) / len(train_rows)
        self.strength = strength
        self.outcomes = defaultdict(list)
        for row in train_rows:
            for feature_and_key in keys(row).items():
                self.outcomes[feature_and_key].append(is_late(row))

    def contributions(self, row: dict) -> dict[str, float]:
        log_odds_deltas = {}
        for feature, key in keys(row).items():
            if None not in key and (labels := self.outcomes.get((feature, key))):
                smoothed_rate = (sum(labels) + self.strength * self.rate) / (
                    len(labels) + self.strength
                )
                log_odds_deltas[feature] = logit(smoothed_rate) - logit(self.rate)
        return log_odds_deltas

    def score(self, row: dict, excluded_feature: str | None = None) -> float:
        return logit(self.rate) + sum(
            value
            for name, value in self.contributions(row).items()
            if name != excluded_feature
        )

    def quality(
        self, rows: list[dict], excluded_feature: str | None = None
    ) -> tuple[float | None, float]:
        """Return the AUC, computed over all pairs of delayed and on-time flights, and the log loss."""
        pos_scores, neg_scores = (
            [self.score(row, excluded_feature) for row in rows if is_late(row) == label]
            for label in (1, 0)
        )
        margins = [
            round(pos, 6) - round(neg, 6) for pos in pos_scores for neg in neg_scores
        ]
        auc = (
            fmean((margin > 0) + (margin == 0) / 2 for margin in margins)
            if margins
            else None
        )
        return auc, fmean(
            math.log1p(math.exp(score))
            for score in neg_scores + [-score for score in pos_scores]
        )

    def confusion(self, rows: list[dict], threshold: float) -> list[int]:
        """Return the confusion matrix counts as [tp, fp, fn, tn]."""
        outcomes = [(self.score(row) > threshold, is_late(row)) for row in rows]
        return [
            outcomes.count((predicted, actual))
            for predicted in (True, False)
            for actual in (True, False)
        ]

    def best_threshold(self, rows: list[dict]) -> float:
        def balanced_accuracy(threshold: float) -> float:
            tp, fp, fn, tn = self.confusion(rows, threshold)
            return (tp / (tp + fn) + tn / (tn + fp)) / 2

        scores = sorted(map(self.score, rows))
        return max(
            (scores[math.ceil(step * len(scores) / 40) - 1] for step in range(1, 40)),
            key=balanced_accuracy,
        )
