"""Declared schemas of the feeds.

Feeds arrive as files whose types cannot be trusted to inference: the link
log as Parquet, caregiver events as CSV with a header, the disability flag
extract (16 fields) and the monthly rating spool (42 fields) as headerless
CSV read by position.  Identifiers are declared as strings where leading
zeros matter.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)


def _schema(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T, DT = (StringType(), IntegerType(), LongType(), DoubleType(),
                     TimestampType(), DateType())

# One version of a person-to-source link, as delivered in link-log files.
LINK_LOG_SCHEMA = _schema([
    ("MVIPersonICN", S),
    ("MVITreatingFacilityInstitutionSID", L),
    ("TreatingFacilityPersonIdentifier", S),
    ("EDIPI", S),
    ("ActiveMergedIdentifierCode", S),
    ("OpCode", S),
    ("CorrelationModifiedDateTime", T),
    ("calc_IngestionTimestamp", T),
    ("POWFlag", S),
    ("source_file", S),
])

# Caregiver case events exported from the CRM.
CAREGIVER_EVENT_SCHEMA = _schema([
    ("Id", S),
    ("Caregiver_ICN__c", S),
    ("Veteran_ICN__c", S),
    ("Applicant_Type__c", S),
    ("Caregiver_Status__c", S),
    ("Dispositioned_Date__c", DT),
    ("Benefits_End_Date__c", DT),
    ("CreatedDate", T),
    ("LastModifiedDate", T),
    ("source_file", S),
])

# The 16-field disability flag extract, in file order.
RATING_FLAGS_SCHEMA = _schema([
    ("EDI_PI", S), ("SSN_NBR", S), ("FILE_NBR", S), ("LAST_NM", S),
    ("FIRST_NM", S), ("MIDDLE_NM", S), ("PAYEE_TYPE_CD", S),
    ("PT35_RATING_DT", S), ("PT35_PRMLGN_DT", S), ("EFFECTIVE_DATE", S),
    ("END_DT", S), ("PT_35_FLAG", S), ("COMBND_DEGREE_PCT", I), ("ICN", S),
    ("EDIPI", S), ("PARTICIPANT_ID", S),
])

# The 42-field monthly disability spool, in file order.
RATING_SPOOL_SCHEMA = _schema([
    ("PTCPNT_ID", L), ("FILE_NBR", D), ("LAST_NM", S), ("FIRST_NM", S),
    ("MIDDLE_NM", S), ("SUFFIX_NM", S), ("STA_NBR", I), ("BRANCH_OF_SERV", S),
    ("DATE_OF_BIRTH", I), ("DATE_OF_DEATH", I), ("VET_SSN_NBR", I),
    ("SVC_NBR", S), ("AMT_GROSS_OR_NET_AWARD", I), ("AMT_NET_AWARD", I),
    ("NET_AWARD_DATE", I), ("SPECL_LAW_IND", I), ("VET_SSN_VRFCTN_IND", I),
    ("WIDOW_SSN_VRFCTN_IND", I), ("PAYEE_SSN", I), ("ADDRS_ONE_TEXT", S),
    ("ADDRS_TWO_TEXT", S), ("ADDRS_THREE_TEXT", S), ("ADDRS_CITY_NM", S),
    ("ADDRS_ST_CD", S), ("ADDRS_ZIP_PREFIX_NBR", I),
    ("MIL_POST_OFFICE_TYP_CD", S), ("MIL_POSTAL_TYPE_CD", S),
    ("COUNTRY_TYPE_CODE", I), ("SUSPENSE_IND", I), ("PAYEE_NBR", I),
    ("EOD_DT", I), ("RAD_DT", I), ("ADDTNL_SVC_IND", S), ("ENTLMT_CD", S),
    ("DSCHRG_PAY_GRADE_NM", S), ("AMT_OF_OTHER_RETIREMENT", I),
    ("RSRVST_IND", S), ("NBR_DAYS_ACTIVE_RESRV", I),
    ("CMBNED_DEGREE_DSBLTY", I), ("DSBL_DTR_DT", I), ("DSBL_TYP_CD", S),
    ("VA_SPCL_PROV_CD", I),
])

# The spool as stored with its delivering file.
RATING_UPDATES_SCHEMA = StructType(
    RATING_SPOOL_SCHEMA.fields + [StructField("source_file", S, True)])

# Crosswalk: one row per person, one nullable column per source slot.
CROSSWALK_SCHEMA = _schema([
    ("MVIPersonICN", S), ("participant_id", S), ("edipi", S), ("va_profile_id", S),
])

# Caregiver status table (merge key EDIPI).
CAREGIVER_STAGING_SCHEMA = _schema([
    ("EDIPI", S), ("ICN", S), ("Batch_CD", S),
    ("SC_Combined_Disability_Percentage", I), ("PT_Indicator", S),
    ("Individual_Unemployability", S), ("Status_Begin_Date", DT),
    ("Status_Last_Update", S), ("Status_Termination_Date", DT), ("Status", S),
    ("SDP_Event_Created_Timestamp", T),
])

# Disability rating table (merge key edipi).
RATING_STAGING_SCHEMA = _schema([
    ("edipi", S), ("ICN", S), ("Batch_CD", S),
    ("SC_Combined_Disability_Percentage", S), ("PT_Indicator", S),
    ("Individual_Unemployability", S), ("Status_Begin_Date", S),
    ("Status_Last_Update", S), ("Status_Termination_Date", S),
    ("SDP_Event_Created_Timestamp", T),
])


def conform(df, schema: StructType):
    """Select a schema's columns from ``df`` in order, cast to its types.

    Columns the frame lacks become typed NULLs; extra columns are dropped.
    ``try_cast`` keeps a malformed value from failing the whole job.
    """
    from pyspark.sql import functions as F

    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            c = df[field.name]
            if df.schema[field.name].dataType != field.dataType:
                c = c.try_cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
