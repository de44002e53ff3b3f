"""What the log tells about its users: accounts run together, kinds of buyers, and missing profile codes."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise import schemas
from cartwise.functions.columns import action_count
from cartwise.operators.groups import linked_groups
from cartwise.session import in_all_tasks, materialize
from cartwise.sources.tables import read_table

log_of_run = logging.getLogger(__name__)

# Actions of more users than this are common: only users who share two of them are compared.
COMMON_USERS = 100
ROUNDING = 1e-9

SEGMENT_VALUES = ("clicks", "purchases", "merchants", "days")
SEGMENT_STARTS = 5

KNOWN_CODES = {"age_range": tuple(range(1, 9)), "gender": (schemas.FEMALE, schemas.MALE)}
# Users with average profiles that a merchant seems to have besides its own.
PRIOR_USERS = 10
# How much a user's merchants count against the shares among all users.
EVIDENCE_WEIGHTS = (0.0, 0.3, 1.0)


# Accounts run together ----------------------------------------------------------------------

def _candidate_pairs(sets: DataFrame, min_shared: int, similarity: float, common_users: int) -> DataFrame:
    """Pairs (a, b) of accounts, a < b, that may be similar enough; none that is gets lost.

    An account's actions are put in an order with the common ones last.  Two similar accounts
    share so many that their first shared one, and the second, lie early in both
    orders.  So accounts meet at their early rare actions, and at pairs of
    early common ones.
    """
    actions = sets.select("account", "size", F.explode("actions").alias("action"))
    common = materialize(actions.groupBy("action").agg(F.count(F.lit(1)).alias("users")).where(F.col("users") > common_users))
    place = F.struct(F.coalesce("users", F.lit(0)).alias("users"), "action")
    ordered = actions.join(common, "action", "left").groupBy("account", "size").agg(F.sort_array(F.collect_list(place)).alias("actions"))

    needed = F.greatest(F.lit(min_shared), F.ceil(F.col("size") * similarity - ROUNDING)).cast("int")
    early = ordered.withColumn("spare", F.col("size") - needed).select(
        "account", "size", "spare", "actions", F.posexplode(F.slice("actions", 1, F.col("spare") + 1)).alias("at", "first"))
    second = F.when(F.col("first.users") == 0, F.array("first")).otherwise(
        F.slice("actions", F.col("at") + 2, F.col("spare") + 1 - F.col("at")))
    meetings = materialize(early.select("account", "size", (F.col("size") - F.col("at")).alias("left"),
                                        F.col("first.action").alias("first"), F.explode(second.getField("action")).alias("second")))

    one, other = meetings.alias("one"), meetings.alias("other")
    both = F.col("one.size") + F.col("other.size")
    # What is left of the orders bounds what the two can share.
    enough = F.least("one.left", "other.left") >= F.greatest(
        F.lit(min_shared), both * (similarity / (1 + similarity)) - ROUNDING)
    met = (F.col("one.first") == F.col("other.first")) & (F.col("one.second") == F.col("other.second"))
    return one.join(other, met & (F.col("one.account") < F.col("other.account")) & enough).select(
        F.col("one.account").alias("a"), F.col("other.account").alias("b")).distinct()


def accounts_acting_alike(log: DataFrame, min_shared: int = 3, similarity: float = 0.3,
                          common_users: int = COMMON_USERS) -> DataFrame:
    """Users who put in the cart, buy or mark the same items on the same days as others, in groups.

    Two users are linked when they share at least ``min_shared`` (two or more) distinct (item, day, action), and
    these make up at least ``similarity`` of all that the two did.  A group holds all users that links connect.
    One row for each linked user: the smallest user of the group as ``group_id``, the group's
    users, and the users linked directly.  Rows without user, item or day are left out.

    Users with equal actions are compared as one account, so a large group of
    copies costs one comparison.
    """
    if min_shared < 2:
        raise ValueError("min_shared must be at least 2")
    done = log.where(F.col("action_type").isin(*schemas.ENGAGEMENT) & F.col("user_id").isNotNull()
                     & F.col("item_id").isNotNull() & F.col("time_stamp").isNotNull())
    action = F.concat_ws(":", "item_id", "time_stamp", "action_type")
    users = materialize(done.groupBy("user_id").agg(F.sort_array(F.collect_set(action)).alias("actions"))
                        .where(F.size("actions") >= min_shared))
    sets = materialize(users.groupBy("actions").agg(F.min("user_id").alias("account"), F.count(F.lit(1)).alias("copies"))
                       .withColumn("size", F.size("actions")))

    pairs = _candidate_pairs(sets, min_shared, similarity, common_users)
    one = sets.select(F.col("account").alias("a"), F.col("actions").alias("actions_a"), F.col("copies").alias("copies_a"))
    other = sets.select(F.col("account").alias("b"), F.col("actions").alias("actions_b"), F.col("copies").alias("copies_b"))
    shared = F.size(F.array_intersect("actions_a", "actions_b"))
    links = pairs.join(one, "a").join(other, "b").withColumn("shared", shared).where(
        (F.col("shared") >= min_shared)
        & (F.col("shared") / (F.size("actions_a") + F.size("actions_b") - F.col("shared")) >= similarity))
    links = materialize(links.select("a", "b", "copies_a", "copies_b"))

    partners = links.select("a", "copies_b").union(links.select("b", "copies_a")).toDF("account", "n").groupBy(
        "account").agg(F.sum("n").alias("partners"))
    accounts = sets.select("account", "copies").join(partners, "account", "left").join(
        linked_groups(links).withColumnRenamed("id", "account"), "account", "left").select(
        "account", "copies", F.coalesce("group_id", "account").alias("group_id"),
        (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("linked_users")).where("linked_users > 0")
    accounts = materialize(accounts)
    sizes = accounts.groupBy("group_id").agg(F.sum("copies").alias("group_users"))
    of_set = sets.select("actions", "account").join(accounts.join(sizes, "group_id"), "account")
    return users.join(materialize(of_set), "actions").select("user_id", "group_id", "group_users", "linked_users")


# Kinds of buyers ----------------------------------------------------------------------------

def buyer_segments(log: DataFrame, day: int = schemas.DOUBLE_ELEVEN, k: int = 5, seed: int = 42) -> DataFrame:
    """The day's buyers in k segments by their clicks, purchases, merchants and days over the season.

    Segments are k-means clusters of the values' logarithms, each scaled to equal spread.
    The best of several starts is kept.  Segment 1 is the least active.  Buyers with equal values share a segment, and with
    fewer than k different buyers there are fewer segments.
    """
    bought = F.coalesce((F.col("action_type") == schemas.PURCHASE) & (F.col("time_stamp") == day), F.lit(False))
    keys = ["user_id", "seller_id", "time_stamp"]
    visits = in_all_tasks(log.where(F.col("user_id").isNotNull()).select(*keys, "action_type"), *keys).groupBy(*keys).agg(
        action_count(schemas.CLICK).alias("clicks"), action_count(schemas.PURCHASE).alias("purchases"), F.max(bought).alias("bought"))
    buyers = materialize(visits.groupBy("user_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("purchases").alias("purchases"), F.count_distinct("seller_id").alias("merchants"),
        F.count_distinct("time_stamp").alias("days"), F.max("bought").alias("bought")).where("bought").drop("bought"))
    if buyers.isEmpty():
        return buyers.withColumn("segment", F.lit(1))

    spread = buyers.agg(*[f(F.log1p(c)).alias(f"{name}_{c}") for c in SEGMENT_VALUES
                          for name, f in (("mean", F.mean), ("sd", F.stddev_pop))]).first()
    scaled = [((F.log1p(c) - spread[f"mean_{c}"]) / (spread[f"sd_{c}"] or 1.0)).alias(f"scaled_{c}") for c in SEGMENT_VALUES]
    assembler = VectorAssembler(inputCols=[f"scaled_{c}" for c in SEGMENT_VALUES], outputCol="features")
    # Buyers with equal values are one weighted point.
    points = materialize(buyers.groupBy(*SEGMENT_VALUES).agg(F.count(F.lit(1)).cast("double").alias("buyers")))
    points = assembler.transform(points.select("buyers", *scaled))
    # The block solver fails where the start finds fewer than k different points.
    models = [KMeans(k=k, seed=seed + i, maxIter=200, tol=1e-6, weightCol="buyers", solver="row").fit(points)
              for i in range(SEGMENT_STARTS)]
    model = min(models, key=lambda m: m.summary.trainingCost)
    by_activity = sorted(range(len(model.clusterCenters())), key=lambda i: sum(model.clusterCenters()[i]))
    number = F.array(*[F.lit(by_activity.index(i) + 1) for i in range(len(by_activity))])
    return model.transform(assembler.transform(buyers.select("*", *scaled))).select(
        "user_id", *SEGMENT_VALUES, F.get(number, F.col("prediction")).alias("segment"))


# Missing profile codes ----------------------------------------------------------------------

class CompletedProfiles(NamedTuple):
    profiles: DataFrame
    quality: DataFrame


def _user_evidence(visits: DataFrame, known: DataFrame, code: str, shares: dict[int, float]) -> DataFrame:
    """Per user and possible value, how much the user's merchants speak for it: columns for_<value>."""
    counts = visits.join(known, "user_id").groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(code) == v).alias(f"n_{v}") for v in shares])
    ratios = counts.select("merchant_id", *[
        F.log((F.col(f"n_{v}") / share + PRIOR_USERS) / (F.col("n") + PRIOR_USERS)).alias(f"for_{v}")
        for v, share in shares.items()])
    return visits.join(materialize(ratios), "merchant_id").groupBy("user_id").agg(
        *[F.sum(f"for_{v}").alias(f"for_{v}") for v in shares])


def _likeliest(shares: dict[int, float], weight: float) -> Column:
    """The value with the best score; the smallest of equal ones."""
    scores = [F.struct((F.lit(math.log(share)) + weight * F.coalesce(f"for_{v}", F.lit(0.0))).alias("score"),
                       F.lit(-v).alias("value")) for v, share in shares.items()]
    return -F.array_max(F.array(*scores))["value"]


def _shares(known: DataFrame, code: str) -> dict[int, float]:
    counts = {r[code]: r["count"] for r in known.groupBy(code).count().collect()}
    values = KNOWN_CODES[code]
    return {v: (counts.get(v, 0) + 1) / (sum(counts.values()) + len(values)) for v in values}


def _infer(users: DataFrame, visits: DataFrame, code: str) -> tuple[DataFrame, tuple]:
    """user_id and the inferred value for every user, and how often that is right for users held back.

    A fifth of the known users decides how much the merchants count.  They count only if that gives clearly more right
    answers than always the most common value.  Another fifth measures the result.
    """
    known = users.where(F.col(code).isNotNull()).select("user_id", code)
    fold = F.pmod(F.xxhash64(F.lit(code), "user_id"), F.lit(5))
    learn = known.where(fold > 1)
    shares = _shares(learn, code)
    held = known.where(fold <= 1).withColumn("decides", fold == 0).join(
        _user_evidence(visits, learn, code, shares), "user_id", "left")
    right = {r["decides"]: r for r in held.groupBy("decides").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(_likeliest(shares, w) == F.col(code)).alias(f"right_{i}")
                                        for i, w in enumerate(EVIDENCE_WEIGHTS)]).collect()}
    best = 0
    if True in right:
        row = right[True]
        best = max(range(len(EVIDENCE_WEIGHTS)), key=lambda i: (row[f"right_{i}"], -i))
        if row[f"right_{best}"] - row["right_0"] <= 2 * math.sqrt(row["n"]):
            best = 0
    test = right.get(False)
    quality = (code, test["n"] if test else 0, test[f"right_{best}"] / test["n"] if test else None,
               test["right_0"] / test["n"] if test else None)

    shares = _shares(known, code)
    if best == 0:
        return users.select("user_id", F.lit(max(shares, key=lambda v: (shares[v], -v))).alias("inferred")), quality
    evidence = _user_evidence(visits, known, code, shares)
    inferred = users.select("user_id").join(evidence, "user_id", "left")
    return inferred.select("user_id", _likeliest(shares, EVIDENCE_WEIGHTS[best]).alias("inferred")), quality


def complete_profiles(info: DataFrame, log: DataFrame) -> CompletedProfiles:
    """Age and gender of every user of the profiles and the log, inferred from the user's merchants where unknown.

    A value is known if the user's profile rows hold exactly one valid one.  Others are
    inferred by comparing who else visits the user's merchants, and marked by ``age_known`` and ``gender_known``.
    ``quality`` has a row for each of the two: how many known users were held back to test it, the share of them inferred right,
    and the share that has the most common value.
    """
    valid = {code: F.when(F.col(code).isin(*values), F.col(code)) for code, values in KNOWN_CODES.items()}
    stated = info.select("user_id", *[v.alias(code) for code, v in valid.items()]).union(
        log.select("user_id", F.lit(None).cast("int"), F.lit(None).cast("int")))
    one = [F.when(F.min(code) == F.max(code), F.min(code)).alias(code) for code in KNOWN_CODES]
    users = materialize(stated.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(*one))
    visits = materialize(log.where(F.col("user_id").isNotNull() & F.col("seller_id").isNotNull()).select(
        "user_id", F.col("seller_id").alias("merchant_id")).distinct())
    profiles, rows = users, []
    for code in KNOWN_CODES:
        inferred, quality = _infer(users, visits, code)
        rows.append(quality)
        log_of_run.info("%s: %d users held back, share inferred right %s, share with the most common value %s", *quality)
        profiles = profiles.join(inferred.withColumnRenamed("inferred", f"inferred_{code}"), "user_id")
    profiles = profiles.select(
        "user_id", *[F.coalesce(code, f"inferred_{code}").cast("int").alias(code) for code in KNOWN_CODES],
        F.col("age_range").isNotNull().alias("age_known"), F.col("gender").isNotNull().alias("gender_known"))
    return CompletedProfiles(profiles, info.sparkSession.createDataFrame(
        rows, "code string, users_held_back long, share_right double, share_most_common double"))


# Jobs over a folder of tables --------------------------------------------------------------

def accounts_acting_alike_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accounts_acting_alike(read_table(spark, tables_dir, "user_log"))


def buyer_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_segments(read_table(spark, tables_dir, "user_log"))


def complete_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_profiles(read_table(spark, tables_dir, "user_info"), read_table(spark, tables_dir, "user_log")).profiles


def profile_inference_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of ages and of genders inferred right for known users held back."""
    return complete_profiles(read_table(spark, tables_dir, "user_info"), read_table(spark, tables_dir, "user_log")).quality
