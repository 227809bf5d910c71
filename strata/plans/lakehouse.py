"""Sensor lakehouse: landing -> trusted -> curated zones.

The default functions reproduce the zone semantics exactly, quirks included:
gating joins keep join multiplicity (a reading appears once per matching
customer record) and the training table pairs readings on time alone. The
documented alternatives are separate functions or options: a semi-join gate,
readings restricted to after consent, pairing only within one customer, and
dropping personal data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import epoch_ms_to_timestamp
from strata.operators.components import connected_components
from strata.operators.gating import gate_by_key, semi_gate
from strata.operators.ordering import sessions_by_gap, with_previous

READING_COLUMNS = ["user", "timestamp", "x", "y", "z"]
TRAINING_COLUMNS = [*READING_COLUMNS, "distanceFromObject"]


def _require(df: DataFrame, *cols: str) -> None:
    # A missing column named `user` would otherwise resolve to the SQL
    # function current_user() and silently gate on the session's user name.
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; has {df.columns}")


def customer_trusted(customers: DataFrame) -> DataFrame:
    """Customer records with a research-consent date (0 counts as a date)."""
    return customers.where(F.col("shareWithResearchAsOfDate").isNotNull())


def without_withdrawn(customers: DataFrame) -> DataFrame:
    """Customer records without those of customers who withdrew their research
    consent: some record of theirs has a consent date, but none of their latest
    ones. Records without an email stay."""
    agreed = F.col("shareWithResearchAsOfDate").isNotNull()
    # The greatest struct has the latest update and, among its records, any consent.
    latest = F.max(F.struct("lastUpdateDate", agreed.alias("agreed")))["agreed"]
    per_customer = customers.groupBy("email").agg(F.max(agreed).alias("ever"), latest.alias("still"))
    return customers.join(per_customer.where("ever AND NOT still"), "email", "left_anti").select(*customers.columns)


def device_owners(customers: DataFrame, readings: DataFrame, steps: DataFrame) -> DataFrame:
    """Per device serial, the phone user whose readings fall on most of the device's
    reading times, and whether a customer record has that email and serial. Ties go
    to the smallest email; a device that no user matches has none."""
    times = steps.select("serialNumber", "sensorReadingTime").distinct()
    users = readings.where(F.col("user").isNotNull()).select("user", F.col("timestamp").alias("at")).distinct()
    matches = times.join(users, times["sensorReadingTime"] == users["at"]).groupBy("serialNumber", "user").count()
    best = matches.groupBy(F.col("serialNumber").alias("serial")).agg(F.min(F.struct((-F.col("count")).alias("order"), "user")).alias("best"))
    devices = times.groupBy("serialNumber").agg(F.count("sensorReadingTime").alias("device_times"))
    owned = devices.join(best, F.col("serialNumber").eqNullSafe(F.col("serial")), "left").select(
        "serialNumber", F.col("best.user").alias("email"), "device_times", F.coalesce(-F.col("best.order"), F.lit(0)).alias("matched_times")
    )
    records = customers.select("email", "serialNumber").distinct().withColumn("found", F.lit(True))
    return owned.join(records, ["email", "serialNumber"], "left").select(
        "serialNumber", "email", "device_times", "matched_times", F.coalesce("found", F.lit(False)).alias("on_record")
    )


def accelerometer_trusted(readings: DataFrame, trusted: DataFrame) -> DataFrame:
    """Phone readings whose ``user`` equals a trusted ``email`` exactly, once per
    matching trusted record."""
    _require(readings, *READING_COLUMNS)
    return gate_by_key(readings.select(*READING_COLUMNS), trusted, "user", "email")


def customer_curated(trusted: DataFrame, readings_trusted: DataFrame) -> DataFrame:
    """Distinct trusted customer records with at least one trusted reading.

    The readings are reduced to their distinct users (map-side) before the
    semi-join, so the huge side never shuffles row by row."""
    _require(readings_trusted, "user")
    users = readings_trusted.select(readings_trusted["user"]).distinct()
    return semi_gate(trusted, users, "email", "user").distinct()


def step_trainer_trusted(steps: DataFrame, curated: DataFrame, how: str = "inner") -> DataFrame:
    """Device readings whose serial belongs to a curated customer.

    ``how="inner"`` keeps a reading once per matching curated record (the zone
    job's join); ``how="semi"`` keeps each reading once."""
    cols = ["sensorReadingTime", "serialNumber", "distanceFromObject"]
    if how == "semi":
        return semi_gate(steps.select(*cols), curated, "serialNumber", "serialNumber")
    if how != "inner":
        raise ValueError(f"how must be 'inner' or 'semi', not {how!r}")
    return gate_by_key(steps.select(*cols), curated, "serialNumber", "serialNumber")


def machine_learning_curated(readings_trusted: DataFrame, steps_trusted: DataFrame) -> DataFrame:
    """Every pair of a trusted phone reading and a trusted device reading with
    equal time; identity is not compared. An equi-join on the time, so a hot
    time is split by adaptive skew handling rather than paired by a cross
    product."""
    a = readings_trusted.select(*READING_COLUMNS)
    s = steps_trusted.select(
        F.col("sensorReadingTime").alias("__t"), F.col("distanceFromObject")
    )
    return a.join(s, a["timestamp"] == s["__t"], "inner").select(*TRAINING_COLUMNS)


def nearest_in_time(readings_trusted: DataFrame, steps_trusted: DataFrame, tolerance: int = 50) -> DataFrame:
    """Every trusted device reading with the trusted phone readings nearest to it in time,
    if they are at most ``tolerance`` milliseconds apart; of two equally near times the
    earlier counts. Identity is not compared, and repeated readings keep their number.

    Distinct times are matched first, by stretches as long as the tolerance reaches, so a
    device time meets at most one phone time per millisecond in reach. Readings then join
    on equal times, where Spark can split a frequent one."""
    length = 2 * tolerance + 1

    def stretch(time):
        return time - F.pmod(time, F.lit(length))

    phone = readings_trusted.select(F.col("timestamp").alias("near")).distinct().withColumn("stretch", stretch(F.col("near")))
    at = F.col("sensorReadingTime")
    reach = F.array_distinct(F.array(stretch(at - tolerance), stretch(at + tolerance)))
    device = steps_trusted.select(at).distinct().select("sensorReadingTime", F.explode(reach).alias("stretch"))
    apart = F.abs(F.col("near") - at)
    nearest = (
        device.join(phone, "stretch")
        .where(apart <= tolerance)
        .groupBy("sensorReadingTime")
        .agg(F.min(F.struct(apart.alias("apart"), "near"))["near"].alias("near"))
    )
    paired = steps_trusted.select("sensorReadingTime", "distanceFromObject").join(nearest, "sensorReadingTime")
    a = readings_trusted.select(*READING_COLUMNS)
    return paired.join(a, a["timestamp"] == paired["near"]).select(
        *READING_COLUMNS, "sensorReadingTime", "distanceFromObject"
    )


def machine_learning_same_customer(
    readings_trusted: DataFrame, steps_trusted: DataFrame, curated: DataFrame
) -> DataFrame:
    """Training pairs kept only when the phone's user and the device's serial
    are the email and serial of one curated customer record.

    Each phone reading is first tagged with its owner's distinct serials; the
    pairing is then an equi-join on (time, serial), which is both exact and far
    smaller than pairing on time alone and filtering afterwards."""
    owners = curated.select(
        F.col("email").alias("__email"), F.col("serialNumber").alias("__serial")
    ).distinct()
    a = readings_trusted.select(*READING_COLUMNS)
    tagged = a.join(owners, a["user"] == owners["__email"], "inner").select(
        *READING_COLUMNS, "__serial"
    )
    s = steps_trusted.select(
        F.col("sensorReadingTime").alias("__t"),
        F.col("serialNumber").alias("__s"),
        "distanceFromObject",
    )
    return tagged.join(
        s, (tagged["timestamp"] == s["__t"]) & (tagged["__serial"] == s["__s"]), "inner"
    ).select(*TRAINING_COLUMNS)


def readings_after_consent(
    readings: DataFrame, trusted: DataFrame, inclusive: bool = False
) -> DataFrame:
    """Phone readings of trusted customers taken strictly after (or, with
    ``inclusive``, at or after) the research-consent date, once per qualifying
    trusted record.

    Trusted records are reduced to (email, consent date, copies) before the
    join; the join is an equi-join on the email with the time comparison as a
    residual condition."""
    _require(readings, *READING_COLUMNS)
    consents = (
        trusted.select(
            F.col("email").alias("__email"), F.col("shareWithResearchAsOfDate").alias("__since")
        )
        .where(F.col("__email").isNotNull() & F.col("__since").isNotNull())
        .groupBy("__email", "__since")
        .agg(F.count(F.lit(1)).alias("__copies"))
    )
    r = readings.select(*READING_COLUMNS)
    after = r["timestamp"] >= consents["__since"] if inclusive else r["timestamp"] > consents["__since"]
    joined = r.join(consents, (r["user"] == consents["__email"]) & after, "inner")
    copies = F.explode(F.array_repeat(F.lit(True), F.col("__copies").cast("int")))
    return joined.select(*READING_COLUMNS, copies.alias("__c")).drop("__c")


def anonymize(df: DataFrame, columns: Sequence[str] = ("user",)) -> DataFrame:
    """``df`` without the personal-data columns (the email is in ``user``)."""
    return df.drop(*columns)


def consent_leak_audit(
    customers: DataFrame, readings_trusted: DataFrame, steps_trusted: DataFrame
) -> DataFrame:
    """Rows of the trusted sensor tables traceable to customers who never gave
    research consent: readings whose user is not a consenting email, and device
    readings whose serial is also registered to a non-consenting email."""
    emails = customers.groupBy("email").agg(
        F.max(F.col("shareWithResearchAsOfDate").isNotNull().cast("int")).alias("__consents")
    )
    consenting = emails.where(F.col("__consents") == 1).select(F.col("email").alias("__e"))
    non_consenting = emails.where(F.col("__consents") == 0).select("email")
    leaked_serials = (
        customers.join(non_consenting, "email", "left_semi")
        .select(F.col("serialNumber").alias("__s"))
        .where(F.col("__s").isNotNull())
        .distinct()
    )
    # Sensor rows are counted per user / serial first (partially, map-side),
    # so the joins see one row per key instead of one per reading.
    r = readings_trusted.groupBy("user").agg(F.count(F.lit(1)).alias("__n"))
    r_flag = r.join(consenting, r["user"] == consenting["__e"], "left").select(
        "__n", F.col("__e").isNull().alias("leak")
    )
    s = steps_trusted.groupBy("serialNumber").agg(F.count(F.lit(1)).alias("__n"))
    s_flag = s.join(leaked_serials, s["serialNumber"] == leaked_serials["__s"], "left").select(
        "__n", F.col("__s").isNotNull().alias("leak")
    )

    def summary(flags: DataFrame, name: str) -> DataFrame:
        return flags.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("leak"), F.col("__n"))), F.lit(0))
            .cast("long")
            .alias("leaked_rows"),
        )

    return summary(r_flag, "accelerometer_trusted").unionByName(
        summary(s_flag, "step_trainer_trusted")
    )


def alignment_fanout_profile(readings_trusted: DataFrame, steps_trusted: DataFrame) -> DataFrame:
    """Per reading time on both sensors: phone rows, device rows and the pairs
    they yield. Both sides are counted per time before the join, so this
    measures the training table's fan-out without building it."""
    a = readings_trusted.groupBy(F.col("timestamp").alias("reading_time")).agg(
        F.count(F.lit(1)).alias("phone_rows")
    )
    s = steps_trusted.groupBy(F.col("sensorReadingTime").alias("reading_time")).agg(
        F.count(F.lit(1)).alias("device_rows")
    )
    return a.join(s, "reading_time").select(
        "reading_time",
        "phone_rows",
        "device_rows",
        (F.col("phone_rows") * F.col("device_rows")).alias("pairs"),
    )


def device_reading_gaps(steps: DataFrame, min_gap_ms: int = 1000) -> DataFrame:
    """Gaps longer than ``min_gap_ms`` between consecutive readings of one
    device serial: ``serialNumber``, ``gap_start`` and ``gap_end`` (the reading
    times on either side, epoch ms) and ``gap_ms``.

    Devices report every few hundred milliseconds while recording, so a gap
    marks dropped readings or the pause between two recordings. The
    predecessor comes from :func:`strata.operators.with_previous`, so a serial
    holding a large share of the readings spans many tasks.
    """
    readings = steps.where(
        F.col("serialNumber").isNotNull() & F.col("sensorReadingTime").isNotNull()
    ).select("serialNumber", "sensorReadingTime")
    paired = with_previous(readings, ["serialNumber"], ["sensorReadingTime"], ["sensorReadingTime"])
    gap = F.col("sensorReadingTime") - F.col("previous_sensorReadingTime")
    return paired.where(gap > F.lit(min_gap_ms)).select(
        "serialNumber",
        F.col("previous_sensorReadingTime").alias("gap_start"),
        F.col("sensorReadingTime").alias("gap_end"),
        gap.alias("gap_ms"),
    )


def recording_sessions(steps: DataFrame, max_gap_ms: int = 1000) -> DataFrame:
    """Runs of one device serial's readings with no gap over ``max_gap_ms``:
    ``serialNumber``, ``recording_start``, ``recording_end`` (epoch ms),
    ``readings`` and ``duration_ms``. These are the continuous segments usable
    for training. Built by :func:`strata.operators.sessions_by_gap`, so a serial
    with a large share of the readings spans many tasks.
    """
    readings = steps.where(
        F.col("serialNumber").isNotNull() & F.col("sensorReadingTime").isNotNull()
    )
    runs = sessions_by_gap(
        readings,
        ["serialNumber"],
        "sensorReadingTime",
        [],
        lambda previous, current: current - previous > F.lit(max_gap_ms),
    )
    return runs.select(
        "serialNumber",
        F.col("session_start").alias("recording_start"),
        F.col("session_end").alias("recording_end"),
        F.col("rows").alias("readings"),
        (F.col("session_end") - F.col("session_start")).alias("duration_ms"),
    )


def device_sharing_groups(customers: DataFrame) -> DataFrame:
    """Emails linked, directly or through others, by sharing a device serial;
    one row per email of a group of two or more emails, labelled with the
    group's smallest email."""
    comps = connected_components(customers, "email", "serialNumber")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        comps.join(sizes, "component")
        .where(F.col("group_size") >= 2)
        .select("email", F.col("component").alias("group_id"), "group_size")
    )


def customer_master(customers: DataFrame) -> DataFrame:
    """One record per customer, with all serial numbers ever registered.

    Records with the same email, but for case and white space around it, are one
    customer's; those without an email are left out. Name, phone and birthday are the
    latest known. Consent dates come from the latest records alone, as consent may have been
    withdrawn since an earlier one. Equally late records give the smallest value."""
    email = F.lower(F.regexp_replace("email", r"(?U)\A\s+|\s+\z", ""))
    age = F.coalesce(-F.col("lastUpdateDate"), F.lit(2**63 - 1))

    def latest(name: str, known: bool) -> Column:
        value = F.struct(age.alias("age"), F.col(name).isNull().alias("unknown"), F.col(name).alias("value"))
        return F.min(F.when(F.col(name).isNotNull(), value) if known else value)["value"].alias(name)

    return (
        customers.where(F.col("email").isNotNull())
        .withColumn("email", email)
        .groupBy("email")
        .agg(
            *[latest(name, known=True) for name in ("customerName", "phone", "birthDay")],
            F.min("registrationDate").alias("registrationDate"),
            F.max("lastUpdateDate").alias("lastUpdateDate"),
            *[latest(f"shareWith{kind}AsOfDate", known=False) for kind in ("Research", "Public", "Friends")],
            F.array_sort(F.collect_set("serialNumber")).alias("serialNumbers"),
        )
    )


def consent_timeline(customers: DataFrame) -> DataFrame:
    """Customers (distinct emails) by the month, in UTC, of their earliest research,
    public and friends sharing consent; months without any are absent."""
    kinds = {"research": "Research", "public": "Public", "friends": "Friends"}
    first = customers.where(F.col("email").isNotNull()).groupBy("email").agg(
        *[F.min(f"shareWith{name}AsOfDate").alias(kind) for kind, name in kinds.items()]
    )
    dates = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("ms")) for k in kinds]))
    given = first.select(dates.alias("given")).select("given.*").where("ms IS NOT NULL")
    at = epoch_ms_to_timestamp("ms")
    return (
        given.groupBy(F.year(at).alias("year"), F.month(at).alias("month"))
        .agg(*[F.count_if(F.col("kind") == k).alias(f"{k}_customers") for k in kinds])
        .orderBy("year", "month")
    )


def sensor_coverage(readings: DataFrame, steps: DataFrame, curated: DataFrame) -> DataFrame:
    """Per curated email, its phone readings and the part of them taken at the time
    of a trusted device reading. Readings are counted per user and time before they
    meet the device times, so repeats and heavy users cost little."""
    times = step_trainer_trusted(steps, curated, how="semi").select(F.col("sensorReadingTime").alias("__t")).distinct()
    own = semi_gate(readings.select("user", "timestamp"), curated, "user", "email")
    counted = own.groupBy("user", "timestamp").agg(F.count(F.lit(1)).alias("n"))
    met = counted.join(times, counted["timestamp"] == times["__t"], "left")
    covered = F.coalesce(F.sum(F.when(F.col("__t").isNotNull(), F.col("n"))), F.lit(0))
    return (
        met.groupBy(F.col("user").alias("email"))
        .agg(F.sum("n").alias("phone_readings"), covered.alias("covered_readings"))
        .withColumn("coverage", F.col("covered_readings") / F.col("phone_readings"))
    )


# ---------------------------------------------------------------- DuckDB SQL stating each result
DEVICE_READING_GAPS_SQL = """
SELECT serialNumber, previous AS gap_start, sensorReadingTime AS gap_end,
       sensorReadingTime - previous AS gap_ms
FROM (SELECT serialNumber, sensorReadingTime,
             lag(sensorReadingTime) OVER (PARTITION BY serialNumber ORDER BY sensorReadingTime) AS previous
      FROM step_trainer_landing
      WHERE serialNumber IS NOT NULL AND sensorReadingTime IS NOT NULL)
WHERE sensorReadingTime - previous > 1000
"""

RECORDING_SESSIONS_SQL = """
WITH q AS (
  SELECT serialNumber, sensorReadingTime AS t,
         lag(sensorReadingTime) OVER (PARTITION BY serialNumber ORDER BY sensorReadingTime) AS p
  FROM step_trainer_landing
  WHERE serialNumber IS NOT NULL AND sensorReadingTime IS NOT NULL),
r AS (
  SELECT *, sum(CASE WHEN p IS NULL OR t - p > 1000 THEN 1 ELSE 0 END)
         OVER (PARTITION BY serialNumber ORDER BY t ROWS UNBOUNDED PRECEDING) AS n
  FROM q)
SELECT serialNumber, min(t) AS recording_start, max(t) AS recording_end, count(*) AS readings,
       max(t) - min(t) AS duration_ms
FROM r GROUP BY serialNumber, n
"""

DEVICE_SHARING_GROUPS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT a.email AS e1, b.email AS e2
  FROM customer_landing a JOIN customer_landing b ON a.serialNumber = b.serialNumber
  WHERE a.email IS NOT NULL AND b.email IS NOT NULL),
reach(src, dst) AS (
  SELECT e1, e2 FROM links
  UNION
  SELECT r.src, l.e2 FROM reach r JOIN links l ON r.dst = l.e1)
SELECT src AS email, min(dst) AS group_id, count(DISTINCT dst) AS group_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
"""

CUSTOMER_MASTER_SQL = r"""
WITH r AS (SELECT * REPLACE (lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email)
           FROM customer_landing WHERE email IS NOT NULL)
SELECT email,
       first(customerName ORDER BY lastUpdateDate DESC NULLS LAST, customerName) FILTER (customerName IS NOT NULL),
       first(phone ORDER BY lastUpdateDate DESC NULLS LAST, phone) FILTER (phone IS NOT NULL),
       first(birthDay ORDER BY lastUpdateDate DESC NULLS LAST, birthDay) FILTER (birthDay IS NOT NULL),
       min(registrationDate), max(lastUpdateDate),
       first(shareWithResearchAsOfDate ORDER BY lastUpdateDate DESC NULLS LAST, shareWithResearchAsOfDate NULLS LAST),
       first(shareWithPublicAsOfDate ORDER BY lastUpdateDate DESC NULLS LAST, shareWithPublicAsOfDate NULLS LAST),
       first(shareWithFriendsAsOfDate ORDER BY lastUpdateDate DESC NULLS LAST, shareWithFriendsAsOfDate NULLS LAST),
       coalesce(list_sort(list(DISTINCT serialNumber) FILTER (serialNumber IS NOT NULL)), [])
FROM r GROUP BY email
"""
