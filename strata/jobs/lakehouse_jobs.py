"""Lakehouse jobs computed from the three landing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata.plans import lakehouse as lk
from strata.sources.tables import read_table


@dataclass(frozen=True)
class Zones:
    """Landing inputs and the zone tables derived from them (lazily)."""

    customers: DataFrame
    readings: DataFrame
    steps: DataFrame

    @property
    def customer_trusted(self) -> DataFrame:
        return lk.customer_trusted(self.customers)

    @property
    def accelerometer_trusted(self) -> DataFrame:
        return lk.accelerometer_trusted(self.readings, self.customer_trusted)

    @property
    def customer_curated(self) -> DataFrame:
        return lk.customer_curated(self.customer_trusted, self.accelerometer_trusted)

    @property
    def step_trainer_trusted(self) -> DataFrame:
        return lk.step_trainer_trusted(self.steps, self.customer_curated)

    @property
    def accelerometer_after_consent(self) -> DataFrame:
        return lk.readings_after_consent(self.readings, self.customer_trusted)

    @property
    def customer_curated_after_consent(self) -> DataFrame:
        return lk.customer_curated(self.customer_trusted, self.accelerometer_after_consent)


def landing(spark: SparkSession, source_dir: str) -> Zones:
    return Zones(
        customers=read_table(spark, source_dir, "customer_landing"),
        readings=read_table(spark, source_dir, "accelerometer_landing"),
        steps=read_table(spark, source_dir, "step_trainer_landing"),
    )


def customer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer records with a research-consent date."""
    return landing(spark, source_dir).customer_trusted


def accelerometer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Phone readings of consenting customers, once per matching customer record."""
    return landing(spark, source_dir).accelerometer_trusted


def customer_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct consenting customers with at least one trusted phone reading."""
    return landing(spark, source_dir).customer_curated


def step_trainer_trusted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device readings whose serial belongs to a curated customer."""
    return landing(spark, source_dir).step_trainer_trusted


def step_trainer_trusted_semi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Device readings of curated customers' serials, each kept once however many
    records share the serial."""
    z = landing(spark, source_dir)
    return lk.step_trainer_trusted(z.steps, z.customer_curated, how="semi")


def machine_learning_curated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted phone and device readings paired by equal reading time."""
    z = landing(spark, source_dir)
    return lk.machine_learning_curated(z.accelerometer_trusted, z.step_trainer_trusted)


def accelerometer_after_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted phone readings taken strictly after the customer's research-consent date."""
    return landing(spark, source_dir).accelerometer_after_consent


def customer_curated_after_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct consenting customers with at least one reading taken after consent."""
    return landing(spark, source_dir).customer_curated_after_consent


def machine_learning_curated_after_consent(spark: SparkSession, source_dir: str) -> DataFrame:
    z = landing(spark, source_dir)
    steps = lk.step_trainer_trusted(z.steps, z.customer_curated_after_consent)
    return lk.machine_learning_curated(z.accelerometer_after_consent, steps)


def machine_learning_same_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training pairs at equal times only where phone and device belong to the same
    curated customer."""
    z = landing(spark, source_dir)
    return lk.machine_learning_same_customer(
        z.accelerometer_trusted, z.step_trainer_trusted, z.customer_curated
    )


def anonymized_training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return lk.anonymize(machine_learning_curated(spark, source_dir))


def consent_leak_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the trusted sensor tables traceable to customers who never consented."""
    z = landing(spark, source_dir)
    return lk.consent_leak_audit(z.customers, z.accelerometer_trusted, z.step_trainer_trusted)


def alignment_fanout_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reading time on both sensors: phone rows, device rows and the training pairs
    they yield."""
    z = landing(spark, source_dir)
    return lk.alignment_fanout_profile(z.accelerometer_trusted, z.step_trainer_trusted)


def device_sharing_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of customer emails linked, directly or through others, by a shared device serial."""
    return lk.device_sharing_groups(landing(spark, source_dir).customers)


def train_step_detector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the step-detection model on the curated training table, save it
    under the workspace, and return its held-out evaluation."""
    from strata.plans.step_model import train_step_detector as train
    from strata.sources.tables import new_run_dir

    model, report = train(machine_learning_curated(spark, source_dir))
    model.save(f"{new_run_dir(spark, 'step_detector')}/model")
    return report


def device_reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps of more than a second between consecutive readings of each device."""
    return lk.device_reading_gaps(landing(spark, source_dir).steps)


def recording_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Continuous recordings of each device: runs of readings with no gap over a second."""
    return lk.recording_sessions(landing(spark, source_dir).steps)


def device_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each device, the phone user whose readings coincide with its readings most
    often, to find wrong or shared serial numbers in customer records."""
    z = landing(spark, source_dir)
    return lk.device_owners(z.customers, z.readings, z.steps)


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per customer, merged from repeated and differently spelt records,
    with all devices the customer ever registered."""
    return lk.customer_master(landing(spark, source_dir).customers)


def consent_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per month of their first research, public and friends consent."""
    return lk.consent_timeline(landing(spark, source_dir).customers)


def sensor_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each curated customer's phone readings with a device reading at the
    same time."""
    z = landing(spark, source_dir)
    return lk.sensor_coverage(z.readings, z.steps, z.customer_curated)


def align_sensors_nearest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every trusted device reading with the phone readings nearest in time, at most 50 ms
    away, to save readings that fall between two phone readings."""
    z = landing(spark, source_dir)
    return lk.nearest_in_time(z.accelerometer_trusted, z.step_trainer_trusted)
