"""Domain knowledge as data: staging field maps, code sets and the declared model tests.

Each staging spec row is ``(column, raw field, kind, width)``. ``kind`` picks the lenient
typing rule (see ``carelake.functions.casts``); ``width`` is the declared text width, or
``None``. A raw field of ``None`` means no delivery carries it, so the column is a typed NULL.
"""

from __future__ import annotations

# Staged beneficiary snapshot: staged column, raw delivery field, typing rule, text width.
STG_BENEFICIARIES = [
    ("beneficiary_id", "BENE_ID", "id", 20),
    ("birth_date", "BENE_BIRTH_DT", "date", None),
    ("death_date", "BENE_DEATH_DT", "date", None),
    ("gender", "SEX_IDENT_CD", "text", 1),
    ("race_code", "BENE_RACE_CD", "text", 1),
    ("county_code", "BENE_CNTY_CD", "text", 3),
    ("state_code", "BENE_STATE_CD", "text", 2),
    ("zip_code", "BENE_ZIP_CD", "text", 9),
    ("enrollment_year", "BENE_ENROLLMT_REF_YR", "whole", None),
    ("part_a_status", "BENE_PTA_STUS_CD", "text", 2),
    ("part_b_status", "BENE_PTB_STUS_CD", "text", 2),
    ("part_a_months", "BENE_HI_CVRAGE_TOT_MONS", "whole", None),
    ("part_b_months", "BENE_SMI_CVRAGE_TOT_MONS", "whole", None),
    ("hmo_months", "BENE_HMO_CVRAGE_TOT_MONS", "whole", None),
    ("part_d_months", "PTD_PLAN_CVRG_MONS", "whole", None),
    ("medicare_status", "BENE_MDCR_STATUS_CD", "text", 2),
    ("dual_status", "BENE_DUAL_STUS_CD", "text", 2),
    ("valid_from", "VALID_FROM", "timestamp", None),
    ("valid_to", "VALID_TO", "timestamp", None),
]

# Staged claim line over all seven claim files.
STG_CLAIMS = [
    ("claim_id", "CLM_ID", "id", 20),
    ("beneficiary_id", "BENE_ID", "id", 16),
    ("claim_start_date", "CLM_FROM_DT", "date", None),
    ("claim_end_date", "CLM_THRU_DT", "date", None),
    ("claim_payment_amount", "CLM_PMT_AMT", "amount", None),
    ("primary_payer_paid_amount", "NCH_PRMRY_PYR_CLM_PD_AMT", "amount", None),
    ("claim_type_cd", "NCH_CLM_TYPE_CD", "text", 2),
    ("provider_number", "PRVDR_NUM", "text", 10),
    ("attending_physician_npi", "AT_PHYSN_NPI", "text", 10),
    ("operating_physician_npi", "OP_PHYSN_NPI", "text", 10),
    ("diagnosis_code_1", "ICD_DGNS_CD1", "text", 7),
    ("diagnosis_code_2", "ICD_DGNS_CD2", "text", 7),
    ("diagnosis_code_3", "ICD_DGNS_CD3", "text", 7),
    ("procedure_code_1", "ICD_PRCDR_CD1", "text", 7),
    ("procedure_code_2", "ICD_PRCDR_CD2", "text", 7),
    ("total_charge_amount", "CLM_TOT_CHRG_AMT", "amount", None),
    ("deductible_amount", "NCH_BENE_PTB_DDCTBL_AMT", "amount", None),
    ("coinsurance_amount", "NCH_BENE_PTB_COINSRNC_AMT", "amount", None),
    ("valid_from", "VALID_FROM", "timestamp", None),
    ("valid_to", "VALID_TO", "timestamp", None),
]

# Staged Part D prescription drug event.
STG_PART_D_EVENTS = [
    ("prescription_event_id", "PDE_ID", "id", 20),
    ("beneficiary_id", "BENE_ID", "id", 16),
    ("service_date", "SRVC_DT", "date", None),
    ("product_service_id", "PROD_SRVC_ID", "text", 20),
    ("quantity_dispensed", "QTY_DSPNSD_NUM", "amount", None),
    ("days_supply", "DAYS_SUPLY_NUM", "whole", None),
    ("total_cost", "TOT_RX_CST_AMT", "amount", None),
    ("part_d_paid_amount", "PTD_TOT_AMT", "amount", None),
    ("patient_paid_amount", "PTNT_PAY_AMT", "amount", None),
    ("prescriber_id", "PRSCRBR_ID", "text", 15),
    ("service_provider_id", "SRVC_PRVDR_ID", "text", 15),
    ("brand_generic_code", "BRND_GNRC_CD", "text", 1),
    ("formulary_id", "FRMLRY_ID", "text", 8),
    ("valid_from", "VALID_FROM", "timestamp", None),
    ("valid_to", "VALID_TO", "timestamp", None),
]

STAGING_SPECS = {
    "stg_beneficiaries": STG_BENEFICIARIES,
    "stg_claims": STG_CLAIMS,
    "stg_part_d_events": STG_PART_D_EVENTS,
}

# Raw claim fields carried by the claim files (the claim table's delivery columns).
CLAIM_RAW_FIELDS = [
    "CLM_ID", "CLM_LINE_NUM", "BENE_ID", "CLM_FROM_DT", "CLM_THRU_DT", "CLM_PMT_AMT",
    "NCH_PRMRY_PYR_CLM_PD_AMT", "NCH_CLM_TYPE_CD", "PRVDR_NUM", "AT_PHYSN_NPI", "OP_PHYSN_NPI",
    "ICD_DGNS_CD1", "ICD_DGNS_CD2", "ICD_DGNS_CD3", "ICD_PRCDR_CD1", "ICD_PRCDR_CD2",
    "CLM_TOT_CHRG_AMT", "NCH_BENE_PTB_DDCTBL_AMT", "NCH_BENE_PTB_COINSRNC_AMT", "CLM_UTLZTN_DAY_CNT",
]

# Raw Part D event fields carried by the drug event files.
DRUG_EVENT_RAW_FIELDS = [
    "PDE_ID", "BENE_ID", "SRVC_DT", "PROD_SRVC_ID", "FILL_NUM", "QTY_DSPNSD_NUM", "DAYS_SUPLY_NUM",
    "TOT_RX_CST_AMT", "PTD_TOT_AMT", "PTNT_PAY_AMT", "PRSCRBR_ID", "SRVC_PRVDR_ID", "BRND_GNRC_CD",
    "FRMLRY_ID",
]

# Raw beneficiary snapshot fields carried by the yearly files.
BENEFICIARY_RAW_FIELDS = [
    "BENE_ID", "BENE_BIRTH_DT", "BENE_DEATH_DT", "SEX_IDENT_CD", "BENE_RACE_CD", "BENE_STATE_CD",
    "BENE_CNTY_CD", "BENE_ZIP_CD", "BENE_ENROLLMT_REF_YR", "BENE_PTA_STUS_CD", "BENE_PTB_STUS_CD",
    "BENE_HI_CVRAGE_TOT_MONS", "BENE_SMI_CVRAGE_TOT_MONS", "BENE_HMO_CVRAGE_TOT_MONS",
    "PTD_PLAN_CVRG_MONS", "BENE_MDCR_STATUS_CD", "BENE_DUAL_STUS_CD", "BENE_ESRD_IND", "PTD_CNTRCT_ID",
]

# Claim type codes accepted by the claims model.
CLAIM_TYPE_CODES = ["10", "20", "30", "40", "50", "60", "61", "71", "72", "82"]

# Gender codes: 1 male, 2 female; anything else is unknown ('U').
GENDER_CODES = ["1", "2"]
# Race codes: 1 White, 2 Black, 3 Other, 4 Asian, 5 Hispanic; anything else is unknown ('U').
RACE_CODES = ["1", "2", "3", "4", "5"]
UNKNOWN_CODE = "U"

# "No value" sentinels of the location codes.
STATE_SENTINEL = "99"
COUNTY_SENTINEL = "999"

# Part A / Part B entitlement statuses that count as full coverage.
FULL_COVERAGE_STATUSES = ["10", "11"]

# Dual-eligibility statuses that mean state medical assistance applies.
DUAL_STATUSES = ["01", "02", "03", "04", "05", "06", "07", "08"]

# Fixed defaults of the silver build.
DEFAULT_AS_OF = "2025-06-30"
DEFAULT_LOADED_AT = "2025-06-30 00:00:00"
DEFAULT_UPDATED_AT = "2025-04-17 08:39:50"
DEFAULT_UPDATED_BY = "etl"

# The twenty declared model tests: (model, column, check, argument).
# ``relationships`` names the parent model and column; ``accepted_values`` lists the values.
MODEL_TESTS = [
    ("stg_beneficiaries", "beneficiary_id", "unique", None),
    ("stg_beneficiaries", "beneficiary_id", "not_null", None),
    ("stg_beneficiaries", "birth_date", "not_null", None),
    ("stg_beneficiaries", "gender", "not_null", None),
    ("stg_beneficiaries", "gender", "accepted_values", ["1", "2"]),
    ("stg_claims", "claim_id", "not_null", None),
    ("stg_claims", "beneficiary_id", "not_null", None),
    ("stg_claims", "beneficiary_id", "relationships", ("stg_beneficiaries", "beneficiary_id")),
    ("stg_claims", "claim_type_cd", "not_null", None),
    ("stg_claims", "claim_type_cd", "accepted_values", CLAIM_TYPE_CODES),
    ("stg_part_d_events", "prescription_event_id", "unique", None),
    ("stg_part_d_events", "prescription_event_id", "not_null", None),
    ("stg_part_d_events", "beneficiary_id", "not_null", None),
    ("stg_part_d_events", "beneficiary_id", "relationships", ("stg_beneficiaries", "beneficiary_id")),
    ("silver_beneficiaries", "beneficiary_id", "unique", None),
    ("silver_beneficiaries", "beneficiary_id", "not_null", None),
    ("silver_beneficiaries", "gender", "not_null", None),
    ("silver_beneficiaries", "gender", "accepted_values", ["1", "2", "U"]),
    ("silver_beneficiaries", "race_code", "not_null", None),
    ("silver_beneficiaries", "race_code", "accepted_values", ["1", "2", "3", "4", "5", "U"]),
]

# Seven claim settings recognised in delivered file names, in match order, with their labels.
CLAIM_FILE_TYPES = [
    ("carrier", "Carrier Claims"),
    ("inpatient", "Inpatient Claims"),
    ("outpatient", "Outpatient Claims"),
    ("dme", "DME Claims"),
    ("hha", "Home Health Claims"),
    ("hospice", "Hospice Claims"),
    ("snf", "Skilled Nursing Claims"),
]

# Candidate delimiters, in tie-break order.
DELIMITER_CANDIDATES = [",", "|", "\t", ";"]
