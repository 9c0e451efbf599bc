"""Requests that compete for unique values, decided in ``seq`` order.

Most requests touch values that nobody else wants and are decided at once. Only the others are put in
order: requests and stored rows that share a wanted value, directly or through others, form a group, and
each group is folded from its first request to its last. Groups are found by passing on their smallest
member, which takes a number of steps that grows with the logarithm of the longest chain, and no group
waits for another.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.functions.materialize import settle

VERDICT = "seq long, rule string"


def shared_groups(pairs: DataFrame) -> DataFrame:
    """``item, group`` for rows ``item, key``: items with a key in common, directly or through others, share a group."""
    links = settle(pairs.distinct())
    groups, state = links.select("item").distinct().withColumn("group", F.col("item")), None
    while True:
        of_key = links.join(groups, "item").groupBy("key").agg(F.min("group").alias("group"))
        groups = links.join(of_key, "key").groupBy("item").agg(F.min("group").alias("group"))
        onward = groups.select(F.col("item").alias("group"), F.col("group").alias("further"))
        groups = settle(groups.join(onward, "group", "left").select("item", F.coalesce("further", "group").alias("group")))
        now = groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()
        if now == state:
            return groups
        state = now


def settle_unique_changes(requests: DataFrame, stored: DataFrame, conflict: str) -> DataFrame:
    """``seq, rule`` for requests that may change a unique value of their owner; rule is NULL where applied.

    ``requests`` holds ``seq, owner, value`` (NULL: keeps its value), ``needs`` (a role that the owner must
    hold, or NULL), ``grants`` (roles it gives) and ``flaw`` (a rule that it breaks by itself, or NULL);
    ``stored`` holds ``owner, value, grants``. In order: a missing role gives ``not_found``, then the flaw
    counts, then ``conflict`` if another owner holds the value at that moment. Applied requests release the
    owner's former value and give their roles to later requests.
    """
    requests = settle(requests.join(stored.select("owner", F.col("grants").alias("held")), "owner", "left"))
    lacks = F.col("needs").isNotNull() & ~F.coalesce(F.array_contains("held", F.col("needs")), F.lit(False))
    sound = requests.where("flaw is null")
    claims = sound.where("value is not null").select("owner", "value").distinct()
    claims = claims.unionByName(stored.join(claims, "value", "left_semi").select("owner", "value")).distinct()
    wanted = claims.groupBy("value").agg(F.count("*").alias("owners")).where("owners > 1").select("value")
    contested = settle(claims.join(wanted, "value", "left_semi"))
    granted = sound.where(F.size("grants") > 0).select("owner").distinct()
    waiting = requests.where(lacks).select("owner").distinct().join(granted, "owner", "left_semi")
    owners = contested.select("owner").unionByName(waiting).distinct()
    links = contested.select(F.col("owner").alias("item"), F.col("value").alias("key"))
    groups = settle(owners.join(shared_groups(links).withColumnRenamed("item", "owner"), "owner", "left")
                    .select("owner", F.coalesce("group", "owner").alias("group")))
    columns = ["seq", "owner", "value", "needs", "grants", "flaw"]
    rows = requests.select(*columns).unionByName(stored.select("owner", "value", "grants"), allowMissingColumns=True).join(groups, "owner")

    def fold(group: pd.DataFrame) -> pd.DataFrame:
        holders, values, roles, verdicts = defaultdict(set), {}, defaultdict(set), []
        for r in group.astype(object).where(group.notna(), None).sort_values("seq", na_position="first").itertuples():
            rule = None
            if r.seq is not None:
                if r.needs is not None and r.needs not in roles[r.owner]:
                    rule = "not_found"
                elif r.flaw is not None:
                    rule = r.flaw
                elif r.value is not None and holders[r.value] - {r.owner}:
                    rule = conflict
                verdicts.append((r.seq, rule))
            if rule is None:
                roles[r.owner].update(r.grants)
                if r.value is not None:
                    holders[values.get(r.owner)].discard(r.owner)
                    holders[r.value].add(r.owner)
                    values[r.owner] = r.value
        return pd.DataFrame(verdicts, columns=["seq", "rule"])

    alone = requests.join(groups, "owner", "left_anti").select("seq", F.when(lacks, "not_found").otherwise(F.col("flaw")).alias("rule"))
    return settle(alone.unionByName(rows.groupBy("group").applyInPandas(fold, VERDICT)))


def settle_first_claims(requests: DataFrame, conflicts: dict[str, str]) -> DataFrame:
    """``seq, rule`` for requests that each take several free values at once or none.

    ``conflicts`` maps a value column to the rule that names its conflict, in the order they are checked.
    A request that fails takes nothing.
    """
    requests = settle(requests)
    keys = F.explode(F.array(*[F.concat(F.lit(f"{c}:"), c) for c in conflicts]))
    pairs = requests.select(F.col("seq").alias("item"), keys.alias("key"))
    shared = pairs.groupBy("key").agg(F.count("*").alias("items")).where("items > 1")
    groups = settle(shared_groups(pairs.join(shared, "key", "left_semi")).withColumnRenamed("item", "seq"))

    def fold(group: pd.DataFrame) -> pd.DataFrame:
        taken, verdicts = set(), []
        for r in group.sort_values("seq").to_dict("records"):
            own = {c: (c, r[c]) for c in conflicts}
            rule = next((conflicts[c] for c, key in own.items() if key in taken), None)
            if rule is None:
                taken.update(own.values())
            verdicts.append((r["seq"], rule))
        return pd.DataFrame(verdicts, columns=["seq", "rule"])

    alone = requests.join(groups, "seq", "left_anti").select("seq", F.lit(None).cast("string").alias("rule"))
    return settle(alone.unionByName(requests.join(groups, "seq").groupBy("group").applyInPandas(fold, VERDICT)))


def settle_moves(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Decide moves ``seq, old, new`` of unique keys, given the ``stored`` ones (``key``).

    Rows with ``seq, status`` tell each request's outcome: ``not_found`` if nobody has the old key at that
    moment, ``key_taken`` if somebody has the new one, else ``rekeyed``. Rows without ``seq`` tell which key
    (``final``) took the place of each stored key (``original``) in the end.
    """
    here = stored.distinct().withColumn("here", F.lit(True))
    for side in ("old", "new"):
        found = here.withColumnsRenamed({"key": side, "here": f"{side}_here"})
        requests = requests.join(found, side, "left").withColumn(f"{side}_here", F.coalesce(f"{side}_here", F.lit(False)))
    requests = settle(requests)
    pairs = requests.select(F.col("seq").alias("item"), F.explode(F.array_distinct(F.array("old", "new"))).alias("key"))
    shared = pairs.groupBy("key").agg(F.count("*").alias("items")).where("items > 1")
    groups = settle(shared_groups(pairs.join(shared, "key", "left_semi")).withColumnRenamed("item", "seq"))

    def fold(group: pd.DataFrame) -> pd.DataFrame:
        """Follow the keys in use, each with the one it had at first."""
        group = group.sort_values("seq")
        used = {key: key for side in ("old", "new") for key in group.loc[group[f"{side}_here"], side]}
        rows = []
        for r in group.itertuples():
            status = "not_found" if r.old not in used else "key_taken" if r.new in used else "rekeyed"
            if status == "rekeyed":
                used[r.new] = used.pop(r.old)
            rows.append((r.seq, status, None, None))
        rows += [(None, None, original, final) for final, original in used.items() if final != original]
        return pd.DataFrame(rows, columns=["seq", "status", "original", "final"]).astype({"seq": "Int64"})

    alone = requests.join(groups, "seq", "left_anti").withColumn(
        "status", F.when(~F.col("old_here"), "not_found").when(F.col("new_here"), "key_taken").otherwise("rekeyed"))
    return settle(alone.select("seq", "status")
                  .unionByName(alone.where("status = 'rekeyed'").select(F.col("old").alias("original"), F.col("new").alias("final")),
                               allowMissingColumns=True)
                  .unionByName(requests.join(groups, "seq").groupBy("group").applyInPandas(
                      fold, "seq long, status string, original string, final string")))
