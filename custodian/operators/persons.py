"""One id for each person behind the CRM contacts, also across accounts.

1. Contacts with the same name and address are one profile; profiles stand for their contacts
   from here on, so copies cost nothing.
2. Profiles that share an address, phone or email and a first or last name are ordered by
   name within that block, and near neighbours are compared.  The number of comparisons
   grows with the profiles however many share a block.
3. The match model, learned from steward decisions, scores those pairs.
4. Matching profiles form groups.  A false link can chain two people together, so every profile
   also has to match its group's best linked one; those that don't are grouped again without it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodian.functions import ascii_digits, normalized_email, strip_space
from custodian.operators.graph import pair_components
from custodian.operators.matching import pair_features, score_pairs

NEIGHBOURS = 5


def _plain(column: str) -> Column:
    text = strip_space(F.lower(column))
    return F.when(text != "", text)


def profiles(contacts: DataFrame) -> DataFrame:
    """(contact_id, profile_id): the smallest contact_id with the same full name and address."""
    parts = [_plain(c) for c in ("first_name", "last_name", "address", "postal_code")]
    keyed = contacts.select("contact_id", F.when(
        F.size(F.array_compact(F.array(*parts))) == len(parts), F.sha2(F.to_json(F.array(*parts)), 256)).alias("key"))
    smallest = keyed.filter("key IS NOT NULL").groupBy("key").agg(F.min("contact_id").alias("profile_id"))
    return keyed.join(smallest, "key", "left").select(
        "contact_id", F.coalesce("profile_id", "contact_id").alias("profile_id"))


def candidate_pairs(contacts: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Distinct pairs of contacts that share a contact point and a name and stand close in their block."""
    first, last = _plain("first_name"), _plain("last_name")
    digits = F.when(F.length(ascii_digits(F.col("phone"))) >= 7, ascii_digits(F.col("phone")))
    place = F.concat_ws("|", _plain("address"), _plain("postal_code"))
    points = {"place": F.when(_plain("address").isNotNull(), place), "phone": digits,
              "email": F.when(F.col("email") != "", normalized_email(F.col("email")))}
    blocks = [F.struct(F.concat(F.lit(f"{kind}/{shared}/"), point, F.lit("|"), name).alias("block"), other.alias("order"))
              for kind, point in points.items() for shared, name, other in (("first", first, last), ("last", last, first))]
    rows = (contacts.select("contact_id", F.explode(F.array(*blocks)).alias("b"))
            .select("contact_id", "b.*").filter("block IS NOT NULL"))
    order = Window.partitionBy("block").orderBy("order", "contact_id")
    near = rows.select("contact_id", F.collect_list("contact_id").over(order.rowsBetween(1, neighbours)).alias("others"))
    pair = near.select("contact_id", F.explode("others").alias("other")).filter(F.col("contact_id") != F.col("other"))
    return pair.select(F.least("contact_id", "other").alias("left_contact_id"),
                       F.greatest("contact_id", "other").alias("right_contact_id")).distinct()


def matching_pairs(pairs: DataFrame, contacts: DataFrame, model: PipelineModel, least: float = 0.5) -> DataFrame:
    """The pairs that the model takes for one person."""
    values = contacts.select("contact_id", "account_id", "first_name", "last_name",
                             normalized_email(F.col("email")).alias("email"),
                             ascii_digits(F.col("phone")).alias("digits"), "address", "postal_code")
    unlabeled = pairs.withColumns({"label": F.lit(None).cast("boolean"), "in_holdout": F.lit(False)})
    features = pair_features(unlabeled, values).checkpoint()  # a filter on scores would compute them twice
    return (score_pairs(model, features).filter(F.col("match_probability") >= least)
            .select("left_contact_id", "right_contact_id"))


def _checked_groups(links: DataFrame, contacts: DataFrame, model: PipelineModel) -> DataFrame:
    """(node, component) in which every profile matches the one with most links."""
    ends = links.select(F.col("left_contact_id").alias("node")).union(links.select("right_contact_id"))
    degrees = ends.groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    groups = pair_components(links).join(degrees, "node")
    hubs = groups.groupBy("component").agg(F.max_by("node", F.struct("links", "node")).alias("hub"))
    placed = groups.join(hubs, "component").select("node", "hub").checkpoint()
    asked = placed.filter("node <> hub").select(F.least("node", "hub").alias("left_contact_id"),
                                                F.greatest("node", "hub").alias("right_contact_id"))
    agreed = matching_pairs(asked, contacts, model).checkpoint()
    agreed_ends = agreed.select(F.col("left_contact_id").alias("node")).union(agreed.select("right_contact_id")).distinct()
    strays = placed.filter("node <> hub").join(agreed_ends, "node", "left_anti").select("node")
    among = (links.join(strays.withColumnRenamed("node", "left_contact_id"), "left_contact_id", "left_semi")
             .join(strays.withColumnRenamed("node", "right_contact_id"), "right_contact_id", "left_semi"))
    return pair_components(agreed.unionByName(among))


def person_master(contacts: DataFrame, model: PipelineModel) -> DataFrame:
    """(contact_id, person_id, contacts) from one row per contact.

    ``person_id`` is the smallest contact_id of the person and ``contacts`` counts their
    contacts.  A contact without a name or address can still match by phone or email.
    """
    of = profiles(contacts).checkpoint()
    heads = contacts.join(of.select(F.col("profile_id").alias("contact_id")).distinct(), "contact_id", "left_semi").checkpoint()
    links = matching_pairs(candidate_pairs(heads), heads, model).checkpoint()
    groups = _checked_groups(links, heads, model).withColumnRenamed("node", "profile_id")
    placed = of.join(groups, "profile_id", "left").select(
        "contact_id", F.coalesce("component", "profile_id").alias("person"))
    people = placed.groupBy("person").agg(F.min("contact_id").alias("person_id"), F.count(F.lit(1)).alias("contacts"))
    return placed.join(people, "person").select("contact_id", "person_id", "contacts")
