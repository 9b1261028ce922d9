"""Resolve the home network of samples and sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode

from playhead.functions.columns import all_not_null
from playhead.functions.text import network_prefix
from playhead.operators.keyed import broadcast_if_small, join_on
from playhead.runtime import materialize


def with_home(df: DataFrame, homes: DataFrame | None = None) -> DataFrame:
    """Add a ``network`` column identifying each row's home, or null if it cannot be resolved.

    Rows with an address use its network prefix. Account rows have no address and fall back to the
    first unambiguous match among: the home whose settings in ``homes`` list the user, the home in
    which the device name appears, and the home of the user's other rows.
    """
    join_keys = ["device_name", "user_name", "seen_in"]
    df = df.withColumn("seen_in", network_prefix("address"))
    lookup_df = materialize(df.select(*join_keys).distinct()).withColumn(
        "network", col("seen_in")
    )
    address_networks = lookup_df
    if homes is not None:
        user_networks = homes.select(
            explode("user_names").alias("user_name"),
            network_prefix("network").alias("network"),
        )
        lookup_df = _fill_network_by_key(lookup_df, "user_name", user_networks)
    lookup_df = materialize(
        _fill_network_by_key(lookup_df, "device_name", address_networks)
    )
    lookup_df = materialize(_fill_network_by_key(lookup_df, "user_name", lookup_df))
    return join_on(df, broadcast_if_small(lookup_df), join_keys, "left").drop("seen_in")


def _fill_network_by_key(df: DataFrame, key: str, reference_df: DataFrame) -> DataFrame:
    """Fill null ``network`` values where ``key`` maps to exactly one network in ``reference_df``."""
    network_bounds = reference_df.groupBy(key).agg(
        F.min("network").alias("only"), F.max("network").alias("other")
    )
    joined_df = join_on(
        df,
        network_bounds.filter(all_not_null(key)).filter("only = other"),
        [key],
        "left",
    )
    return joined_df.withColumn("network", coalesce("network", "only")).select(
        *df.columns
    )
