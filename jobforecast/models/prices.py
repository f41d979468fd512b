"""Estimate an ad's cost per application (CPA) using only its occupation and location."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobforecast.operators.lookups import Lookup, join_lookups
from jobforecast.sources.folders import materialize

# Smoothing strength: at this many ads, a value's data and the coarser estimate have equal weight.
PRIOR_ADS = 20


def _price_dimensions() -> dict[str, Column]:
    """Return the pricing dimensions, coarsest first, ignoring case and surrounding spaces."""
    onet_digits = F.regexp_replace("onetcode", "[^0-9]", "")
    return {
        "_major_group": F.substring(onet_digits, 1, 2),
        "_state": F.upper(F.trim("state")),
        "_occupation": F.substring(onet_digits, 1, 6),
        "_city": F.upper(F.trim("city")),
    }


@dataclass(frozen=True)
class PriceModel:
    """A multiplicative price model: the mean CPA times one factor per dimension.

    Each factor is the ratio of actual CPA to the CPA predicted by the coarser dimensions, shrunk
    toward 1 for values with few ads. Null and unseen values get a factor of 1. Factors are stored
    in materialized lookup tables, so dimensions can have any cardinality.
    """

    mean: float
    factors: Sequence[Lookup]

    @classmethod
    def fit(cls, ads_df: DataFrame, prior_ads: float = PRIOR_ADS) -> "PriceModel":
        """Fit on ads with a positive numeric ``cpa``. With empty input, every prediction is 1."""
        ads_df = materialize(ads_df.select("onetcode", "state", "city", "cpa"))
        model = cls(ads_df.agg(F.avg("cpa")).first()[0] or 1.0, ())
        prior = prior_ads * F.avg("prediction")
        factor = (F.sum("cpa") + prior) / (F.sum("prediction") + prior)
        for name, dimension in _price_dimensions().items():
            factors_df = (
                model.score(ads_df)
                .groupBy(dimension.alias(name))
                .agg(factor.alias(f"{name}_factor"))
            )
            model = cls(model.mean, (*model.factors, Lookup.of(factors_df, [name])))
        return model

    def score(self, ads_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is always positive."""
        prediction = F.lit(self.mean)
        for lookup in self.factors:
            prediction *= F.coalesce(f"{lookup.keys[0]}_factor", F.lit(1.0))
        joined_df = join_lookups(ads_df.withColumns(_price_dimensions()), *self.factors)
        return joined_df.select(*ads_df.columns, prediction.alias("prediction"))
