"""Readable messages and remedies for rejected requests, by rule code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rule code -> (what is wrong with the request, what its sender can do).
EXPLANATIONS = {
    "bad_json": ("The request body is not one JSON object.", "Send the body again, complete and without further text."),
    "missing_field": ("A required field is absent or empty.", "Fill in every required field of this operation."),
    "bad_value": ("A number, date or time cannot be read.", "Send whole numbers, and times as yyyy-MM-dd HH:mm."),
    "unknown_op": ("No such operation exists.", "Use one of the documented operation names in lower case."),
    "not_found": ("The record to change is not stored.", "Look up its id; it may have been deleted."),
    "blank_name": ("The name has no visible characters.", "Give a name."),
    "blank_specialty": ("The specialty has no visible characters.", "Give a specialty."),
    "bad_national_id": ("The national id does not have the form of one.", "Send its 11 digits without dots or dashes."),
    "bad_date": ("The date is unreadable or lies in the future.", "Send a past date as yyyy-MM-dd."),
    "bad_blood_type": ("The blood type is none of the eight ABO and Rh groups.", "Send A, B, AB or O followed by + or -."),
    "bad_kind": ("The kind of care unit is not a known one.", "Choose one of the listed kinds, spelled as listed."),
    "negative_beds": ("A unit cannot have fewer than zero beds.", "Send zero or a positive number of beds."),
    "bad_weekday": ("The weekday is not spelled as in the roster.", "Use the roster's weekday codes."),
    "bad_period": ("The period is not spelled as in the roster.", "Use the roster's codes for morning, afternoon and night."),
    "bad_role": ("The role is neither resident nor preceptor.", "Name one of the two roles."),
    "bad_residency_year": ("The residency year is not a valid one.", "Send R1, R2 or R3."),
    "bad_degree": ("The degree is not one a preceptor can hold.", "Choose one of the listed degrees, spelled as listed."),
    "bad_table": ("Rows of this table cannot be changed this way.", "Name one of the tables that allow it."),
    "cleared_required": ("The change would empty a field that must have a value.", "Leave the field out or send a new value."),
    "not_positive": ("A quantity or duration is not above zero.", "Send a positive number."),
    "exit_before_entry": ("The discharge lies before the admission.", "Check both times."),
    "already_closed": ("The stay has ended already.", "Nothing to do, unless another stay was meant."),
    "already_admitted": ("The patient has an open stay.", "Discharge the patient from it first."),
    "duplicate_national_id": ("Another person is registered with this national id.", "Use the existing record."),
    "duplicate_license": ("Another professional holds this licence number.", "Check the number, or use the existing record."),
    "duplicate_name": ("Another care unit has this name.", "Choose a name that is free."),
    "duplicate_line": ("The encounter has a line for this procedure.", "Change the quantity of that line instead."),
    "repeated_line": ("The request lists a procedure twice.", "Send one line per procedure."),
    "duplicate": ("The resident holds this very shift.", "Nothing to do, unless another slot was meant."),
    "overlap": ("The resident works in another unit at that time.", "Pick a slot in which the resident is free."),
    "conflict": ("The target slot, or a newer version of the record, is taken.", "Read the current state and decide again."),
    "version_conflict": ("The record has changed since it was read.", "Read the current version and send the change again."),
    "same_slot": ("Source and target are the same slot.", "Name a different target."),
    "no_source_shift": ("The resident has no shift in the slot to move from.", "Check the resident's current shifts."),
    "blocked_billed": ("The line has been billed.", "Reverse the bill before removing it."),
    "restricted": ("Other records still refer to this one.", "Remove or move those first."),
    "key_taken": ("The new id belongs to another record.", "Choose an id that is free."),
    "declined": ("Someone else got the shift first.", "Claim another open shift."),
    "unknown_unit": ("No care unit has this id.", "Look up the unit's id."),
    "unknown_patient": ("No patient has this id.", "Register the patient first."),
    "unknown_resident": ("No resident has this id.", "Check that the person is registered as a resident."),
    "unknown_preceptor": ("No preceptor has this id.", "Check that the person is registered as a preceptor."),
    "unknown_procedure": ("The procedure is not in the catalogue.", "Look up the procedure's id."),
    "unknown_encounter": ("No encounter has this id.", "Record the encounter first."),
}


def message_table(spark: SparkSession) -> DataFrame:
    """(rule, message, hint): the fixed message catalogue as a small frame."""
    return spark.createDataFrame([(rule, *texts) for rule, texts in EXPLANATIONS.items()], "rule string, message string, hint string")


def explain(outcomes: DataFrame) -> DataFrame:
    """Add message and hint to rejected outcomes (op, seq, status, rule, ...); an unlisted rule explains itself.

    The catalogue is a fixed handful of rows, so it is broadcast.
    """
    catalogue = F.broadcast(message_table(outcomes.sparkSession))
    return (outcomes.where(F.col("rule").isNotNull()).join(catalogue, "rule", "left")
            .withColumn("message", F.coalesce("message", "rule")))
