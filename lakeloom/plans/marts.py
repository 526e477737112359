"""Consumption layer: favourites, suggestions, tenure, customer value and the customer profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import (
    at,
    days_between,
    mask_email,
    months_between_starts,
    score_tenths,
    sentence,
    tenths_to_score,
)
from lakeloom.operators.history import valid_at
from lakeloom.operators.lists import order_key, ordered_list, top_k_per_group
from lakeloom.operators.numbering import global_rank, percent_rank_from

AS_OF = "2024-07-01 00:00:00"
LIST_LENGTH = 1000


def retail_keys(keys: DataFrame) -> DataFrame:
    """Every key issued in domain ``retail`` (so neither the unknown member nor other roles)."""
    return keys.where(F.col("domain_cd") == "retail")


def customer_reference(keys: DataFrame) -> DataFrame:
    """Every retail key with its email partly masked for display."""
    return retail_keys(keys).select("customer_key", mask_email("customer_nk").alias("email"))


def favourite_products(customer_summary: DataFrame, product_summary: DataFrame,
                       as_of: str = AS_OF, k: int = 3, descending: bool = False) -> DataFrame:
    """Per customer, names of their ``k`` lowest (or highest) ranked current products.

    The customer's current rows are ranked by ``customer_order_cnt`` first and only then joined
    to current products, so an uncatalogued product uses up a rank. Names are listed by
    ``product_order_cnt`` and then name.
    """
    current = valid_at(customer_summary, as_of).select("customer_key", "product_cd", "customer_order_cnt")
    top = top_k_per_group(current, ["customer_key"], order_key("customer_order_cnt", descending), k)
    products = valid_at(product_summary, as_of).select("product_cd", "product_name", "product_order_cnt")
    entries = top.join(products, "product_cd")
    return ordered_list(entries, ["customer_key"], "product_name",
                        order_key("product_order_cnt", descending), "top_ordered_products", LIST_LENGTH)


def recommend_untried(customers: DataFrame, customer_summary: DataFrame, product_summary: DataFrame,
                      as_of: str = AS_OF, k: int = 3, descending: bool = False) -> DataFrame:
    """Per customer, the ``k`` lowest (or highest) ranked current products they never ordered.

    Equivalent to ranking, for every customer, all current products minus the ones they
    ordered, without forming customers x products. Products get one global rank ``g``. A
    product ranks ``g - b`` among a customer's untried ones, ``b`` being the customer's ordered
    products ranked below ``g``. Between two ordered products ``b`` stays the same, so the ranks
    that qualify are read off the ordered ones before any product is joined: about ``k`` ranks a
    customer, and ``m + k`` at most, ``m`` being the number of current products the customer ordered.

    Any number of products may tie. The list is cut by characters, so of a tie only those names are
    candidates that start within its length after all names the customer ordered are taken out. Ties are
    therefore cut into blocks of one list length, and a customer meets the blocks that can count: about
    one name for each rank and two list lengths, however many products tie.
    """
    products = valid_at(product_summary, as_of).select("product_cd", "product_name", "product_order_cnt")
    ranked = global_rank(products, "product_order_cnt", ascending=not descending, out="_g").withColumn(
        "_length", F.coalesce(F.length("product_name") + 1, F.lit(0)))
    earlier = Window.partitionBy("_g").orderBy("product_name").rowsBetween(Window.unboundedPreceding, -1)
    listed = (ranked.where(F.col("product_name").isNotNull())
              .withColumn("_block", F.floor(F.coalesce(F.sum("_length").over(earlier), F.lit(0)) / LIST_LENGTH)))
    # One shuffle by customer serves all that is read off the ordered products.
    ordered = (customer_summary.select("customer_key", "product_cd").where(F.col("customer_key").isNotNull())
               .repartition("customer_key").distinct())
    bought = ordered.join(ranked.select("product_cd", "_g", "_length"), "product_cd")
    # Past an ordered product, up to and with the next one, as many ordered products rank below.
    w = Window.partitionBy("customer_key").orderBy("_g")
    gaps = bought.select("customer_key", "_g", "_length", (F.col("_g") + 1).alias("_from"),
                         F.least(F.lead("_g").over(w), F.row_number().over(w) + F.lit(k).cast("long")).alias("_to"))
    totals = gaps.groupBy("customer_key").agg(
        F.min("_g").alias("_least"), F.sum("_length").alias("_taken"),
        F.collect_list(F.when(F.col("_from") <= F.col("_to"), F.struct("_from", "_to"))).alias("_gaps"))
    first = F.array(F.struct(F.lit(1).cast("long").alias("_from"), F.least(F.lit(k).cast("long"), "_least").alias("_to")))
    spine = (customers.select("customer_key").join(totals, "customer_key", "left")
             .select("customer_key", F.floor(F.coalesce("_taken", F.lit(0)) / LIST_LENGTH + 1).alias("_blocks"),
                     F.explode(F.concat(first, F.coalesce("_gaps", F.array()))).alias("_gap")))
    wanted = spine.select("customer_key", "_blocks", F.explode(F.sequence("_gap._from", "_gap._to")).alias("_g"))
    wanted = wanted.select("customer_key", "_g", F.explode(F.sequence(F.lit(0), F.col("_blocks"))).alias("_block"))
    # Only ordered products of a wanted rank can be among the candidates.
    near = (bought.withColumn("_seen", F.row_number().over(w)).where(F.col("_g") <= F.col("_seen") + k)
            .select("customer_key", "product_cd"))
    candidates = wanted.join(listed, ["_g", "_block"]).join(near, ["customer_key", "product_cd"], "left_anti")
    return ordered_list(candidates, ["customer_key"], "product_name",
                        order_key("product_order_cnt", descending), "top_ordered_products", LIST_LENGTH)


def customer_timeline(customer_summary: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per customer, days since the latest period start and months from the earliest to it."""
    spans = customer_summary.groupBy("customer_key").agg(F.max("valid_from").alias("_last"),
                                                          F.min("valid_from").alias("_first"))
    return spans.select("customer_key",
                        days_between("_last", at(as_of)).cast("int").alias("last_order_days_ago"),
                        months_between_starts("_first", "_last").cast("int").alias("customer_for_month"))


def customer_spend(customer_summary: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per customer key (NULL included), spend summed over the versions current at ``as_of``."""
    return (valid_at(customer_summary, as_of).groupBy("customer_key")
            .agg(F.sum("customer_order_amt").cast("decimal(38,2)").alias("customer_value_amt")))


def customer_value(customer_summary: DataFrame, as_of: str = AS_OF, with_score: bool = True) -> DataFrame:
    """Per customer, current spend, its percent rank among all customer groups and a 0-10 score."""
    spend = customer_spend(customer_summary, as_of)
    ranked = global_rank(spend, "customer_value_amt", out="_r", count_out="_n")
    cols = ["customer_key", "customer_value_amt", percent_rank_from("_r", "_n").alias("value_rank")]
    if with_score:
        cols.append(tenths_to_score(score_tenths("_r", "_n")).alias("value_score"))
    return ranked.select(*cols)


def customer_profile(customers: DataFrame, timeline: DataFrame, value: DataFrame,
                     favourites: DataFrame, suggestions: DataFrame) -> DataFrame:
    """One row per customer with five sentences; each is NULL when its part is NULL."""
    fav = favourites.select("customer_key", F.col("top_ordered_products").alias("_fav"))
    sug = suggestions.select("customer_key", F.col("top_ordered_products").alias("_sug"))
    joined = (customers.select("customer_key")
              .join(timeline, "customer_key", "left")
              .join(value, "customer_key", "left")
              .join(fav, "customer_key", "left")
              .join(sug, "customer_key", "left"))
    return joined.select(
        "customer_key",
        sentence("Last ordered ", F.col("last_order_days_ago").cast("string"), " days ago").alias("last_order"),
        sentence("Has been customer for ", F.col("customer_for_month").cast("string"), " months")
        .alias("customer_since"),
        sentence("Customer value is ", F.col("value_score").cast("string"), "/ 10").alias("customer_value"),
        sentence("Customer favourite products ", F.col("_fav")).alias("customer_favourite_products"),
        sentence("Customer should try ", F.col("_sug")).alias("everyonelse_favourite_products"))


def profile_from_summaries(keys: DataFrame, customer_summary: DataFrame, product_summary: DataFrame,
                           as_of: str = AS_OF, descending: bool = False) -> DataFrame:
    """The customer profile over retail keys from a customer and a product summary (or history)."""
    customers = retail_keys(keys).select("customer_key")
    return customer_profile(
        customers,
        customer_timeline(customer_summary, as_of),
        customer_value(customer_summary, as_of),
        favourite_products(customer_summary, product_summary, as_of, descending=descending),
        recommend_untried(customers, customer_summary, product_summary, as_of, descending=descending))


def product_popularity(product_summary: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Current products ranked by total ordered quantity, both ways."""
    current = valid_at(product_summary, as_of).select("product_cd", "product_name",
                                                       "product_order_cnt", "product_order_amt")
    ranked = global_rank(current, "product_order_cnt", ascending=True, out="rank_asc",
                         count_out="_n", ties_out="_ties")
    rank_desc = (F.col("_n") + 2 - F.col("rank_asc") - F.col("_ties")).cast("int")
    return ranked.select("product_cd", "product_name", "product_order_cnt", "product_order_amt",
                         F.col("rank_asc").cast("int").alias("rank_asc"), rank_desc.alias("rank_desc"))
