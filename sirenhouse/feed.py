"""Schema of the ambulance-run feed: its 22 fields, their types and the row validation rules."""

# Maximum length in characters that the raw load accepts for each field, in file order.
LOAD_WIDTHS = {
    "incident_dt": 50,
    "incident_county": 100,
    "chief_complaint_dispatch": 400,
    "chief_complaint_anatomic_loc": 400,
    "primary_symptom": 400,
    "provider_impression_primary": 400,
    "disposition_ed": 200,
    "disposition_hospital": 200,
    "injury_flg": 50,
    "naloxone_given_flg": 50,
    "medication_given_other_flg": 50,
    "destination_type": 200,
    "provider_type_structure": 200,
    "provider_type_service": 200,
    "provider_type_service_level": 510,
    "provider_to_scene_mins": 510,
    "provider_to_destination_mins": 510,
    "unit_notified_by_dispatch_dt": 510,
    "unit_arrived_on_scene_dt": 510,
    "unit_arrived_to_patient_dt": 510,
    "unit_left_scene_dt": 500,
    "patient_arrived_destination_dt": 500,
}
RAW_FIELDS = tuple(LOAD_WIDTHS)

# Maps each raw timestamp field to its typed column, in chronological order of encounter events.
TIME_FIELDS = {
    "incident_dt": "incident_dttm",
    "unit_notified_by_dispatch_dt": "unit_notified_by_dispatch_dttm",
    "unit_arrived_on_scene_dt": "unit_arrived_on_scene_dttm",
    "unit_arrived_to_patient_dt": "unit_arrived_to_patient_dttm",
    "unit_left_scene_dt": "unit_left_scene_dttm",
    "patient_arrived_destination_dt": "patient_arrived_destination_dttm",
}
TIMESTAMP_COLUMNS = tuple(TIME_FIELDS.values())
MINUTE_FIELDS = ("provider_to_scene_mins", "provider_to_destination_mins")
FLAG_FIELDS = ("injury_flg", "naloxone_given_flg", "medication_given_other_flg")
ATTRIBUTE_FIELDS = tuple(
    field
    for field in RAW_FIELDS
    if field not in (*TIME_FIELDS, *MINUTE_FIELDS, *FLAG_FIELDS)
)

# Typed columns, in the clean table's column order.
TYPED_COLUMNS = (
    TIMESTAMP_COLUMNS[0],
    *ATTRIBUTE_FIELDS,
    *MINUTE_FIELDS,
    *TIMESTAMP_COLUMNS[1:],
    *FLAG_FIELDS,
)

# Stored hashes depend on this order: file order, with the flags last.
FINGERPRINT_FIELDS = (
    *(field for field in RAW_FIELDS if field not in FLAG_FIELDS),
    *FLAG_FIELDS,
)

# Boolean values used by source systems, in upper case.
TRUE_VALUES = ("Y", "YES", "1", "TRUE", "T")
FALSE_VALUES = ("N", "NO", "0", "FALSE", "F")

# Maps each error type to the validated field. A rejected row gets the error type of the first rule it fails.
RULE_FIELDS = {
    "INVALID_INCIDENT_DT": "incident_dt",
    "MISSING_COUNTY": "incident_county",
    "INVALID_INJURY_FLG": "injury_flg",
    "INVALID_NALOXONE_FLG": "naloxone_given_flg",
    "INVALID_MED_GIVEN_FLG": "medication_given_other_flg",
}

# Error message prefix for rejected rows; the raw row's ID is appended.
REJECT_MESSAGE = "Row rejected in silver validation. BronzeId="

# Raw fields stored with each rejected row so it can still be reviewed after the raw row is archived.
REJECT_SNAPSHOT_FIELDS = (
    "incident_dt",
    "incident_county",
    "primary_symptom",
    "provider_type_service_level",
)
