"""Contact-pair match model trained on data-steward decisions.

Pairs take their latest decision.  Features compare the two contacts' latest
standardized values (names, email, phone digits, address, postal code,
account); a logistic regression from Spark ML is fitted on the pairs outside
the hold-out set and scores every labeled pair.  Feature building is joins
and built-in expressions; training is distributed by Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions import ascii_digits, draw, normalized_email
from custodian.operators.similarity import contact_profile, shingles

HOLDOUT_LIMIT = 858993459  # a fifth of the 32-bit draw range

FEATURES = ("same_account", "same_email", "same_email_local", "same_phone", "first_sim",
            "last_sim", "same_last", "address_sim", "same_postal", "profile_jaccard",
            "both_shared_inbox", "missing_phone")


def labeled_pairs(decisions: DataFrame) -> DataFrame:
    """Latest decision per unordered pair; left/right in binary order; hold-out flag."""
    lo = F.least("left_contact_id", "right_contact_id")
    hi = F.greatest("left_contact_id", "right_contact_id")
    d = decisions.select(lo.alias("left_contact_id"), hi.alias("right_contact_id"), "decision",
                         "decided_at", "decision_id")
    latest = (d.groupBy("left_contact_id", "right_contact_id")
              .agg(F.max(F.struct("decided_at", "decision_id", "decision")).alias("l")))
    key = F.concat(F.col("left_contact_id"), F.lit("|"), F.col("right_contact_id"))
    return latest.select("left_contact_id", "right_contact_id",
                         (F.col("l.decision") == "match").alias("label"),
                         (draw("holdout", key) < F.lit(HOLDOUT_LIMIT)).alias("in_holdout"))


def contact_values(crm_std: DataFrame) -> DataFrame:
    """Latest values per contact (by updated_at, then dt, then greatest values)."""
    w = Window.partitionBy("contact_id").orderBy(
        F.col("updated_at").desc_nulls_last(), F.col("dt").desc_nulls_last(),
        F.col("email").desc_nulls_last(), F.col("phone").desc_nulls_last())
    return (crm_std.filter(F.col("contact_id").isNotNull())
            .withColumn("__r", F.row_number().over(w)).filter("__r = 1")
            .select("contact_id", "account_id", "first_name", "last_name",
                    normalized_email(F.col("email")).alias("email"),
                    ascii_digits(F.col("phone")).alias("digits"), "address", "postal_code"))


def _sim(a: Column, b: Column) -> Column:
    """1 - normalized edit distance of lower-cased values; 0 when either is missing."""
    la, lb = F.lower(a), F.lower(b)
    longest = F.greatest(F.length(la), F.length(lb))
    return F.coalesce(F.when(longest > 0, 1 - F.levenshtein(la, lb) / longest), F.lit(0.0))


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False)).cast("double")


def pair_features(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    # Made once per contact rather than per pair.
    contacts = contacts.withColumn("grams", shingles(contact_profile(
        F.col("first_name"), F.col("last_name"), F.col("address"), F.col("postal_code"))))
    left = contacts.select(*[F.col(c).alias(f"l_{c}") for c in contacts.columns])
    right = contacts.select(*[F.col(c).alias(f"r_{c}") for c in contacts.columns])
    j = (pairs.join(left, F.col("left_contact_id") == F.col("l_contact_id"), "left")
         .join(right, F.col("right_contact_id") == F.col("r_contact_id"), "left"))
    j = j.withColumn("shared", F.size(F.array_intersect("l_grams", "r_grams")))
    union = F.size("l_grams") + F.size("r_grams") - F.col("shared")
    jac = F.coalesce(F.when((union > 0) & (F.col("shared") >= 0), F.col("shared") / union), F.lit(0.0))
    feats = {
        "same_account": _flag(F.col("l_account_id") == F.col("r_account_id")),
        "same_email": _flag(F.col("l_email") == F.col("r_email")),
        "same_email_local": _flag(F.substring_index("l_email", "@", 1)
                                  == F.substring_index("r_email", "@", 1)),
        "same_phone": _flag((F.col("l_digits") == F.col("r_digits")) & (F.length("l_digits") >= 10)),
        "first_sim": _sim(F.col("l_first_name"), F.col("r_first_name")),
        "last_sim": _sim(F.col("l_last_name"), F.col("r_last_name")),
        "same_last": _flag(F.lower("l_last_name") == F.lower("r_last_name")),
        "address_sim": _sim(F.col("l_address"), F.col("r_address")),
        "same_postal": _flag(F.col("l_postal_code") == F.col("r_postal_code")),
        "profile_jaccard": jac.cast("double"),
        "both_shared_inbox": _flag(F.col("l_email").contains("shared")
                                   & F.col("r_email").contains("shared")),
        "missing_phone": _flag(F.col("l_digits").isNull() | F.col("r_digits").isNull()
                               | (F.col("l_digits") == "") | (F.col("r_digits") == "")),
    }
    return j.select("left_contact_id", "right_contact_id", "label", "in_holdout",
                    *[v.cast("double").alias(k) for k, v in feats.items()])


def fit_match_model(features: DataFrame) -> PipelineModel:
    """Logistic regression on the non-hold-out pairs.

    Steward labels are few and some are wrong, so the weights are strongly
    regularized: one mislabeled pair of identical contacts must not teach the
    model that equal phones argue against a match.
    """
    train = features.filter(~F.col("in_holdout")).withColumn("y", F.col("label").cast("double"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="y", maxIter=100, regParam=0.3)
    return Pipeline(stages=[assembler, lr]).fit(train)


def score_pairs(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array(F.col("probability"))[1]
    return scored.select("left_contact_id", "right_contact_id", "label", "in_holdout",
                         p.alias("match_probability"))
