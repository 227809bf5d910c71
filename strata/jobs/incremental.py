"""Keeping the lakehouse and the warehouse up to date batch by batch.

A batch adds to every table what its rows bring, and nothing is built anew. A join gains
the new rows of one side with all rows of the other, and the earlier rows of that with the
new ones of this; so a late customer or song record also completes matches with rows of
earlier batches. After each batch the tables hold what a full build on everything received
so far would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs.lakehouse_jobs import Zones
from strata.operators.surrogate import with_dense_id
from strata.plans import lakehouse as lk
from strata.plans import quality as dq
from strata.plans import warehouse as wh
from strata.schemas import (
    ACCELEROMETER_DDL,
    ARTISTS_DDL,
    CUSTOMER_DDL,
    SONGPLAY_COLUMNS,
    SONGPLAYS_DDL,
    SONGS_DDL,
    STEP_TRAINER_DDL,
    TIME_DDL,
    TRAINING_DDL,
    USERS_DDL,
)
from strata.sources.batches import BatchStore

LAKEHOUSE_TABLES = {
    "customer_trusted": CUSTOMER_DDL,
    "accelerometer_trusted": ACCELEROMETER_DDL,
    "customer_curated": CUSTOMER_DDL,
    "step_trainer_trusted": STEP_TRAINER_DDL,
    "machine_learning_curated": TRAINING_DDL,
}
WAREHOUSE_TABLES = {
    "songplays": SONGPLAYS_DDL,
    "users": USERS_DDL,
    "songs": SONGS_DDL,
    "artists": ARTISTS_DDL,
    "time": TIME_DDL,
}


def lakehouse_store(spark: SparkSession, root: str, database: str = "strata_lakehouse_updates") -> BatchStore:
    return BatchStore(spark, root, database, LAKEHOUSE_TABLES)


def warehouse_store(spark: SparkSession, root: str, database: str = "strata_warehouse_updates") -> BatchStore:
    return BatchStore(spark, root, database, WAREHOUSE_TABLES)


def update_lakehouse(store: BatchStore, batch: int, new: Zones, earlier: Zones) -> None:
    """Add the landing rows ``new`` to the five zone tables, given those of ``earlier``
    batches. A batch that is in the tables already adds nothing."""
    if store.has(batch):
        return
    old = {name: store.read(name) for name in LAKEHOUSE_TABLES}
    customers = store.add("customer_trusted", lk.customer_trusted(new.customers))
    every_customer = old["customer_trusted"].unionByName(customers)
    readings = store.add(
        "accelerometer_trusted",
        lk.accelerometer_trusted(new.readings, every_customer).unionByName(lk.accelerometer_trusted(earlier.readings, customers)),
    )
    # Whoever newly qualifies has a reading among the new trusted ones.
    curated = store.add("customer_curated", lk.customer_curated(every_customer, readings).subtract(old["customer_curated"]))
    steps = store.add(
        "step_trainer_trusted",
        lk.step_trainer_trusted(new.steps, old["customer_curated"].unionByName(curated)).unionByName(
            lk.step_trainer_trusted(earlier.steps, curated)
        ),
    )
    store.add(
        "machine_learning_curated",
        lk.machine_learning_curated(readings, old["step_trainer_trusted"].unionByName(steps)).unionByName(
            lk.machine_learning_curated(old["accelerometer_trusted"], steps)
        ),
    )
    store.commit(batch)


def update_warehouse(
    store: BatchStore, batch: int, new: tuple[DataFrame, DataFrame], earlier: tuple[DataFrame, DataFrame]
) -> None:
    """Add the staged events and song records ``new`` to the five warehouse tables, given
    those of ``earlier`` batches. Rows keep their surrogate keys, and later batches get
    greater ones. A null in a required column raises ``RequiredColumnsError`` and leaves
    the tables as they were; a batch that is in them already adds nothing."""
    if store.has(batch):
        return
    (events, songs), (old_events, old_songs) = new, earlier
    plays = wh.matched_plays(events, old_songs.unionByName(songs))
    new_songs = not songs.isEmpty()
    if new_songs:
        plays = plays.unionByName(wh.matched_plays(old_events, songs))
        near = F.lit(True)
    else:
        # Only plays of the same time can be in the tables already.
        first, last = events.agg(F.min("ts").cast("string"), F.max("ts").cast("string")).first()
        near = F.col("start_time").between(*[F.lit(t).cast("timestamp_ntz") for t in (first, last)]) | F.col("start_time").isNull()
    known = store.read("songplays").where(near).select(*SONGPLAY_COLUMNS)
    numbered = with_dense_id(plays.subtract(known), SONGPLAY_COLUMNS, "songplay_id", store.total("songplays"))
    added = {"songplays": store.add("songplays", numbered)}
    added["users"] = store.add("users", wh.users_dimension(events).subtract(store.read("users")))
    for name, rows in {"songs": wh.songs_dimension(songs), "artists": wh.artists_dimension(songs)}.items():
        added[name] = store.add(name, rows.subtract(store.read(name)) if new_songs else rows)
    added["time"] = store.add("time", wh.time_dimension(added["songplays"]).subtract(store.read("time").where(near)))
    dq.assert_no_nulls(dq.null_counts(added))
    store.commit(batch)
