"""Column expressions: identifier forms, eligibility, padding and casts."""

from idweave.functions.columns import (ALWAYS_ELIGIBLE_STATUSES,
                                       CROSSWALK_SOURCES, DEFENSE_SOURCE,
                                       LIVE_OPS, PRIMARY_CAREGIVER,
                                       SLOT_CODES, date_lit, eligible,
                                       id_prefix, int_id, is_active,
                                       is_live_link, is_live_op, ts_lit,
                                       typed_null, zero_pad3)

__all__ = ["ALWAYS_ELIGIBLE_STATUSES", "CROSSWALK_SOURCES", "DEFENSE_SOURCE",
           "LIVE_OPS", "PRIMARY_CAREGIVER", "SLOT_CODES", "date_lit",
           "eligible", "id_prefix", "int_id", "is_active", "is_live_link",
           "is_live_op", "ts_lit", "typed_null", "zero_pad3"]
