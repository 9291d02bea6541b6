"""Page events: ordered funnels, moves between pages, carts left behind, related
products and visitors active at a time.

All take the clean events. Lines that arrive twice are one event throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.functions.keys import visitor_of

MINUTE = 60
FUNNEL = ("product", "cart", "checkout", "purchase")


def reached_steps(events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per ssid, when it reached each step: t1, t2, ..., null from the first one it didn't reach.

    The first step is reached at its first event, each later one at its first
    event after the one that reached the step before, in the order (st_s, seq).
    The passes over a session's events share one sort; no list of them is built."""
    rows = events.where(F.col("event").isin(*steps)).select("ssid", "event", F.struct("st_s", "seq").alias("at"))
    session = Window.partitionBy("ssid")
    for i, step in enumerate(steps, start=1):
        counts = F.col("event") == step
        if i > 1:
            counts = counts & (F.col("at") > F.col(f"at{i - 1}"))
        rows = rows.withColumn(f"at{i}", F.min(F.when(counts, F.col("at"))).over(session))
    return rows.groupBy("ssid").agg(*[F.first(f"at{i}.st_s").alias(f"t{i}") for i in range(1, len(steps) + 1)])


def step_funnel(sessions: DataFrame, events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """Per site, test group and step: sessions that reach it, their share of those
    of the step before, and the mean seconds between the two.

    ``sessions`` are the de-duplicated sessions; events of other keys are left out."""
    reached = sessions.select("ssid", "site_id", "gr").join(reached_steps(events, steps), "ssid", "left")
    totals = [F.count(F.lit(1)).alias("n0")]
    for i in range(1, len(steps) + 1):
        totals.append(F.count(f"t{i}").alias(f"n{i}"))
        since = F.col(f"t{i}") - F.col(f"t{i - 1}") if i > 1 else F.lit(None).cast("bigint")
        totals.append(F.avg(since).alias(f"s{i}"))
    rows = [
        F.struct(
            F.lit(i).alias("step"),
            F.lit(step).alias("event"),
            F.col(f"n{i}").alias("sessions"),
            F.try_divide(F.col(f"n{i}").cast("double"), F.col(f"n{i - 1}").cast("double")).alias("step_rate"),
            F.col(f"s{i}").alias("avg_seconds"),
        )
        for i, step in enumerate(steps, start=1)
    ]
    by_group = reached.groupBy("site_id", "gr").agg(*totals)
    return by_group.select("site_id", "gr", F.inline(F.array(*rows))).orderBy("site_id", "gr", "step")


def page_flow(events: DataFrame) -> DataFrame:
    """Per site, moves from page to page, with the number of visits that made them.

    A visit's events follow each other by (st_s, seq, event, page). Its first event
    is also a move from null (an entrance), its last one a move to null (an exit)."""
    rows = events.select("site_id", "ssid", "st_s", "seq", "event", "page").distinct()
    visit = Window.partitionBy("ssid").orderBy("st_s", "seq", "event", "page")

    def move(source: Column, target: Column) -> Column:
        return F.struct(source.alias("from_page"), target.alias("to_page"))

    nowhere = F.lit(None).cast("string")
    onwards = move(F.col("page"), F.col("next"))
    moves = F.when(F.col("place") == 1, F.array(move(nowhere, F.col("page")), onwards)).otherwise(F.array(onwards))
    placed = rows.withColumns({"next": F.lead("page").over(visit), "place": F.row_number().over(visit)})
    made = placed.select("site_id", "ssid", F.inline(moves))
    # Per visit first: it needs no further shuffle and leaves few rows of a busy move.
    per_visit = made.groupBy("site_id", "from_page", "to_page", "ssid").agg(F.count(F.lit(1)).alias("n"))
    return per_visit.groupBy("site_id", "from_page", "to_page").agg(
        F.sum("n").alias("moves"), F.count(F.lit(1)).alias("visits")
    )


def cart_times(events: DataFrame) -> DataFrame:
    """Per ssid: when it had cart events, each (st_s, seq) once, its last purchase and last event."""
    at = F.struct("st_s", "seq")
    cart, purchase = (F.when(F.col("event") == name, at) for name in ("cart", "purchase"))
    return events.groupBy("ssid").agg(
        F.max("site_id").alias("site_id"),
        F.collect_set(cart).alias("carts"),
        F.max(purchase).alias("last_purchase"),
        F.max("st_s").alias("last_event_s"),
    )


def merge_cart_times(parts: DataFrame) -> DataFrame:
    """``cart_times`` of all events, from those of parts of them."""
    return parts.groupBy("ssid").agg(
        F.max("site_id").alias("site_id"),
        F.array_distinct(F.flatten(F.collect_list("carts"))).alias("carts"),
        F.max("last_purchase").alias("last_purchase"),
        F.max("last_event_s").alias("last_event_s"),
    )


def cart_state(events: DataFrame) -> DataFrame:
    """Per ssid with a cart event: its carts, last times, and whether the cart was ``left``."""
    return cart_state_at(cart_times(events))


def cart_state_at(times: DataFrame) -> DataFrame:
    """``cart_state`` from the ``cart_times`` of the events.

    A cart is left while no purchase event comes at or after the last cart event in
    the order (st_s, seq), so a late purchase takes a visit back."""
    last_cart = F.array_max("carts")
    left = F.col("last_purchase").isNull() | (F.col("last_purchase") < last_cart)
    return times.where(F.size("carts") > 0).select(
        "ssid",
        "site_id",
        F.size("carts").cast("bigint").alias("carts"),
        last_cart["st_s"].alias("last_cart_s"),
        "last_event_s",
        left.alias("left"),
    )


def abandoned_carts(states: DataFrame) -> DataFrame:
    """The visits whose cart is left behind at the moment."""
    return states.where("left").drop("left")


def related_products(events: DataFrame, most: int = 10) -> DataFrame:
    """Per site and product, the ``most`` others whose viewers overlap most with its own.

    A product is a page without its query part. ``score`` is the share of the viewers of
    either product who viewed both; ties go to the smaller name. Visitors who viewed the same
    products are counted together before pairs are made, so common combinations are paired
    once, however many visitors share them."""
    product = F.substring_index("page", "?", 1).alias("product")
    views = events.where("event = 'product'").select("site_id", visitor_of(F.col("ssid")).alias("visitor"), product)
    # A visitor's products are at most the site's catalogue; collect_set drops repeats before the shuffle.
    per_visitor = views.groupBy("site_id", "visitor").agg(F.array_sort(F.collect_set("product")).alias("products"))
    viewed = per_visitor.groupBy("site_id", "products").agg(F.count(F.lit(1)).alias("n"))
    viewers = viewed.select("site_id", F.explode("products").alias("product"), "n").groupBy("site_id", "product").agg(F.sum("n").alias("viewers"))
    first = viewed.where(F.size("products") > 1).select("site_id", "products", "n", F.explode("products").alias("product"))
    pairs = first.select("site_id", "product", "n", F.explode("products").alias("other")).where("product != other")
    shared = pairs.groupBy("site_id", "product", "other").agg(F.sum("n").alias("shared"))
    counted = shared.join(viewers, ["site_id", "product"]).join(
        viewers.select("site_id", F.col("product").alias("other"), F.col("viewers").alias("other_viewers")), ["site_id", "other"]
    )
    score = F.col("shared") / (F.col("viewers") + F.col("other_viewers") - F.col("shared"))
    place = Window.partitionBy("site_id", "product").orderBy(F.desc("score"), "other")
    ranked = counted.withColumn("score", score).withColumn("rank", F.row_number().over(place))
    return ranked.where(F.col("rank") <= most).select("site_id", "product", "rank", "other", "shared", "score")


def visitor_minutes(events: DataFrame) -> DataFrame:
    """(site_id, begun_s, visitor) for each whole minute with events of the visitor, once."""
    begun = (F.col("st_s") - F.col("st_s") % MINUTE).alias("begun_s")
    return events.select("site_id", begun, visitor_of(F.col("ssid")).alias("visitor")).distinct()


def active_minutes(visited: DataFrame, minutes: int = 5) -> DataFrame:
    """(site_id, minute_s, visitor) for each of the ``minutes`` minutes after one in ``visited``
    (see ``visitor_minutes``). Rows repeat if a visitor came in several of them."""
    later = F.array(*(F.col("begun_s") + MINUTE * i for i in range(1, minutes + 1)))
    return visited.select("site_id", F.explode(later).alias("minute_s"), "visitor")


def count_active(active: DataFrame) -> DataFrame:
    """Distinct visitors per site and minute of ``active`` (see ``active_minutes``)."""
    return active.distinct().groupBy("site_id", "minute_s").agg(F.count(F.lit(1)).alias("visitors"))


def active_visitors(events: DataFrame, minutes: int = 5) -> DataFrame:
    """Per site and whole minute, the distinct visitors with an event in the ``minutes`` minutes before it."""
    return count_active(active_minutes(visitor_minutes(events), minutes))
