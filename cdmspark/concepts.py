"""Standard concept ids used by the conversion, as fixed code tables.

Every table maps a local source value to a concept id of the standard vocabulary; a value that
is not listed maps to 0 ("No matching concept").
"""

from __future__ import annotations

NO_MATCH = 0

# Sex code -> gender concept.
GENDER = {"M": 8507, "남": 8507, "F": 8532, "여": 8532}

# Race concepts, chosen by the first digit of the resident number's back half.
RACE_KOREAN = 38003585
RACE_FOREIGN = 8552
# Century of birth by that digit.
CENTURY_BY_DIGIT = {"9": 1800, "0": 1800, "1": 1900, "2": 1900, "5": 1900, "6": 1900,
                    "3": 2000, "4": 2000, "7": 2000, "8": 2000}
FOREIGN_DIGITS = ("5", "6", "7", "8")
NATIVE_DIGITS = ("0", "1", "2", "3", "4", "9")

# Provider specialty by job code: nurse and physician.
SPECIALTY_NURSE = 32581
SPECIALTY_PHYSICIAN = 32577
NURSE_JOB_CODES = ("500", "912", "916")
PHYSICIAN_JOB_CODES = ("010", "020", "100", "110", "120", "121", "122", "130", "133", "140",
                       "150", "160", "170", "180", "200")
# Specialty by keyword in the job name (lower-cased); the first hit wins.
SPECIALTY_KEYWORDS = ((("간호", "nurse"), SPECIALTY_NURSE), (("의사",), SPECIALTY_PHYSICIAN))

# Visit class (PATFG) -> visit concept: outpatient, inpatient, emergency.
VISIT_CLASS = {"O": 9202, "I": 9201, "E": 9203}
VISIT_INPATIENT = 9201
VISIT_EMERGENCY = 9203
# Visit type: department CTC is a different record type.
VISIT_TYPE_DEFAULT = 44818518
VISIT_TYPE_CTC = 44818519
VISIT_TYPE_CTC_DEPARTMENT = "CTC"
# Admission path -> admitted-from concept.
ADMITTED_FROM = {"1": 8765, "6": 8765, "3": 8892, "7": 8870, "9": 8844}
# Discharge result -> discharged-to concept.
DISCHARGE_TO = {"1": 44790567, "2": 4061268, "3": 8536, "8": 44814693, "9": 8844}

# ICU or ward stay.
STAY_CONCEPT = 32037
STAY_TYPE = 44818518

# Diagnosis: main (Y) or secondary (N); confirmed impression status.
CONDITION_TYPE = {"Y": 44786627, "N": 44786629}
CONDITION_STATUS = {"Y": 4230359, "N": 4033240}

# Record-type concepts of the event tables.
DRUG_TYPE = 38000177
MEASUREMENT_TYPE = 44818702
PROCEDURE_TYPE = 38000275
PERIOD_TYPE = 44814724

# Result comparators, matched against the whole value.
OPERATOR = {">": 4172704, ">=": 4171755, "=": 4172703, "<=": 4171754, "<": 4171756}
# Qualitative results: plus grades as written, words matched lower-cased.
VALUE_SYMBOL = {"+": 4123508, "++": 4126673, "+++": 4125547, "++++": 4126674}
VALUE_WORD = {"negative": 9189, "positive": 9191}

# Vital signs: source column -> (measurement concept, unit concept).
VITALS = (
    ("HT", 4177340, 8582),
    ("WT", 4099154, 9529),
    ("BMI", 40490382, 9531),
    ("SBP", 4152194, 4118323),
    ("DBP", 4154790, 4118323),
    ("PR", 4224504, 4118124),
    ("RR", 4313591, 8541),
    ("BT", 4302666, 586323),
    ("SPO2", 4020553, 8554),
)

# First id of locally minted concepts, and the validity given to them.
LOCAL_CONCEPT_START = 1_000_000_000
