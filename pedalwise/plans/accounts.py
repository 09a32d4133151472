"""Accounts that belong to the same person, so that nobody is counted or written to twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.functions.parsing import parse_mixed_date
from pedalwise.functions.text import strip_unicode_space
from pedalwise.operators.graph import connected_groups
from pedalwise.sources.tables import RawTables


def _plain(column: str) -> Column:
    """Lower-case text without surrounding white space; NULL if nothing is left."""
    return F.nullif(F.lower(strip_unicode_space(column)), F.lit(""))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``(user_id, person_id, accounts)`` per account: the person's smallest id and number of accounts.

    Accounts are linked by an e-mail address, or by first name, last name and birthdate together, and through
    any chain of such links. Missing, blank and unreadable values link nothing. Accounts with equal values
    are all linked to the smallest of them, so a value shared by many makes as many links, not pairs.
    """
    known = users.where("user_id IS NOT NULL")
    email, born = F.array(_plain("email")), parse_mixed_date("birthdate").cast("string")
    signs = known.select("user_id", F.explode(F.array(email, F.array(_plain("first_name"), _plain("last_name"), born))).alias("sign"))
    signs = signs.where(F.forall("sign", lambda value: value.isNotNull())).distinct()
    first = signs.groupBy("sign").agg(F.min("user_id").alias("b"))
    links = signs.join(first, "sign").where("user_id != b").select(F.col("user_id").alias("a"), "b")
    persons = known.select("user_id").distinct().join(
        connected_groups(links).withColumnRenamed("id", "user_id"), "user_id", "left").select(
        "user_id", F.coalesce("first", "user_id").alias("person_id"))
    sizes = persons.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return persons.join(sizes, "person_id").select("user_id", "person_id", "accounts")


def run_duplicate_accounts(spark: SparkSession, source: str) -> DataFrame:
    return duplicate_accounts(RawTables(spark, source).user_accounts)


_PLAIN = r"nullif(lower(regexp_replace({0}, '^[\s\x0B\x{{85}}\p{{Z}}]+|[\s\x0B\x{{85}}\p{{Z}}]+$', '', 'g')), '')"
_BORN = (r"CASE WHEN regexp_full_match(birthdate, '\d{4}-\d{2}-\d{2}') THEN try_strptime(birthdate, '%Y-%m-%d') "
         r"WHEN regexp_full_match(birthdate, '\d{2}/\d{2}/\d{4}') THEN try_strptime(birthdate, '%d/%m/%Y') END")
DUPLICATE_ACCOUNTS_SQL = f"""
WITH RECURSIVE plain AS (
  SELECT user_id, {_PLAIN.format('email')} AS email, {_PLAIN.format('first_name')} AS fn, {_PLAIN.format('last_name')} AS ln,
         {_BORN} AS born FROM user_accounts WHERE user_id IS NOT NULL),
links AS (SELECT a.user_id AS a, b.user_id AS b FROM plain a JOIN plain b ON a.email = b.email
          UNION SELECT a.user_id, b.user_id FROM plain a JOIN plain b ON a.fn = b.fn AND a.ln = b.ln AND a.born = b.born),
reach AS (SELECT DISTINCT user_id AS a, user_id AS b FROM plain
          UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS user_id, MIN(b) AS person_id, COUNT(*) AS accounts FROM reach GROUP BY a"""
