"""Surrogate keys: natural-key candidates, dense issuance, lookups and light integration.

A key table holds ``(customer_key, customer_nk, domain_cd, created_ts)``. Each role (a
``KeySpec``) draws natural keys from a source, in its own domain; several roles may share one
table. New keys continue from the table's maximum, so keys stay unique across loads and domains,
and an issued key never changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import at, natural_key
from lakeloom.operators.numbering import dense_sequence
from lakeloom.sources.key_store import KeyStore

UNKNOWN_KEY = -1
UNKNOWN_NK = "UNKNOWN"
UNKNOWN_DOMAIN = ""


@dataclass(frozen=True)
class KeySpec:
    """One role that receives keys: its domain, natural-key columns and output column.

    ``natural_key_cols`` may be one name or several. ``mask`` marks roles whose natural-key
    columns must not leave the integrated layer.
    """

    domain: str
    natural_key_cols: tuple[str, ...] | str
    key_col: str = "customer_key"
    mask: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        cols = self.natural_key_cols
        return (cols,) if isinstance(cols, str) else tuple(cols)

    def natural_key(self) -> Column:
        return natural_key(list(self.columns))


def unknown_member(spark, run_ts: str) -> DataFrame:
    """The one row that stands for 'no customer': key -1."""
    return spark.range(1).select(F.lit(UNKNOWN_KEY).cast("long").alias("customer_key"),
                                 F.lit(UNKNOWN_NK).alias("customer_nk"),
                                 F.lit(UNKNOWN_DOMAIN).alias("domain_cd"),
                                 at(run_ts).alias("created_ts"))


def key_candidates(keys: DataFrame, sources: Sequence[tuple[KeySpec, DataFrame]]) -> DataFrame:
    """Distinct natural keys per role that have no key in the role's domain yet.

    Columns: ``_role`` (position of the role), ``customer_nk``, ``domain_cd``.
    """
    out = None
    for position, (spec, source) in enumerate(sources):
        nks = source.select(spec.natural_key().alias("customer_nk")).distinct()
        known = keys.where(F.col("domain_cd") == spec.domain).select("customer_nk")
        fresh = (nks.join(known, "customer_nk", "left_anti")
                 .select(F.lit(position).alias("_role"), "customer_nk",
                         F.lit(spec.domain).alias("domain_cd")))
        out = fresh if out is None else out.unionByName(fresh)
    return out


def number_candidates(candidates: DataFrame, current_max: int, run_ts: str) -> DataFrame:
    """Give candidates keys ``m+1, m+2, ...`` by role position, then binary natural-key order."""
    base = max(int(current_max or 0), 0)
    numbered = dense_sequence(candidates, [F.col("_role"), F.col("customer_nk")],
                              out="customer_key", start=base + 1)
    return numbered.select("customer_key", "customer_nk", "domain_cd", at(run_ts).alias("created_ts"))


def issue_keys(store: KeyStore, sources: Sequence[tuple[KeySpec, DataFrame]], run_ts: str,
               owner: str | None = None) -> DataFrame:
    """Issue keys for new natural keys of every role and append them to the key table.

    The unknown member is added once. New keys are written before this returns, so any lookup
    afterwards sees them; a rerun with the same input finds no candidates and adds nothing.
    ``owner`` identifies the writer, so a writer restarted after a stop can take over its own
    lock. Returns the whole key table after the load.
    """
    spark = store.spark
    with store.lock(owner):
        keys = store.read()
        stats = keys.agg(F.max("customer_key").alias("m"),
                         F.max((F.col("customer_key") == UNKNOWN_KEY).cast("int")).alias("u")).first()
        new_keys = number_candidates(key_candidates(keys, sources), stats["m"], run_ts)
        if not stats["u"]:
            new_keys = new_keys.unionByName(unknown_member(spark, run_ts))
        store.append(new_keys)
    return store.read()


def lookup_key(df: DataFrame, keys: DataFrame, spec: KeySpec, out: str | None = None) -> DataFrame:
    """Add the role's key to each row by natural key and domain; a miss gives -1."""
    out = out or spec.key_col
    domain_keys = (keys.where(F.col("domain_cd") == spec.domain)
                   .select(F.col("customer_nk").alias("_nk"), F.col("customer_key").alias("_key")))
    return (df.join(domain_keys, spec.natural_key() == F.col("_nk"), "left")
            .withColumn(out, F.coalesce(F.col("_key"), F.lit(UNKNOWN_KEY).cast("long")))
            .drop("_nk", "_key"))


def drop_masked_columns(df: DataFrame, specs: Sequence[KeySpec]) -> DataFrame:
    """Remove the natural-key columns of every masked role."""
    cols = [c for spec in specs if spec.mask for c in spec.columns]
    return df.drop(*cols)


def light_integrate(current: DataFrame, keys: DataFrame, specs: Sequence[KeySpec]) -> DataFrame:
    """Current source rows with each role's key appended and masked columns removed."""
    out = current
    for spec in specs:
        out = lookup_key(out, keys, spec)
    return drop_masked_columns(out, specs)
