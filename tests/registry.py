"""Jobs of the library paired with the reference SQL that states their result."""

from citylens.plans import (
    addresses,
    ages,
    before_after,
    dob,
    history,
    hotspots,
    housing,
    overview,
    places,
    quality,
    recurrence,
    rounds,
    slices,
    ticket_sites,
)
from citylens.streaming import recent

# (name, job(spark, source), reference SQL, row order is part of the result)
ORACLES = [
    ("housing_class_distribution", housing.housing_class_distribution,
     housing.CLASS_DISTRIBUTION_SQL, True),
    ("housing_borough_share", housing.housing_borough_share, housing.BOROUGH_SHARE_SQL, True),
    ("housing_top_statuses", housing.housing_top_statuses, housing.TOP_STATUSES_SQL, True),
    ("housing_repeat_buildings", housing.housing_repeat_buildings,
     housing.REPEAT_BUILDINGS_SQL, True),
    ("housing_top_zips", housing.housing_top_zips, housing.TOP_ZIPS_SQL, True),
    ("housing_borough_class_mix", housing.housing_borough_class_mix,
     housing.BOROUGH_CLASS_MIX_SQL, True),
    ("housing_rent_impairing", housing.housing_rent_impairing, housing.RENT_IMPAIRING_SQL, True),
    ("housing_class_c_zips", housing.housing_class_c_zips, housing.CLASS_C_ZIPS_SQL, True),
    ("housing_borough_category", housing.housing_borough_category,
     housing.BOROUGH_CATEGORY_SQL, True),
    ("housing_monthly_class_trend", housing.housing_monthly_class_trend,
     housing.MONTHLY_CLASS_TREND_SQL, True),
    ("dob_safety_status_by_borough", dob.dob_safety_status_by_borough,
     dob.SAFETY_STATUS_BY_BOROUGH_SQL, True),
    ("dob_borough_share", dob.dob_borough_share, dob.BOROUGH_SHARE_SQL, True),
    ("dob_type_distribution", dob.dob_type_distribution, dob.TYPE_DISTRIBUTION_SQL, True),
    ("dob_top_streets", dob.dob_top_streets, dob.TOP_STREETS_SQL, True),
    ("dob_borough_status", dob.dob_borough_status, dob.BOROUGH_STATUS_SQL, True),
    ("dob_lag_by_type", dob.dob_lag_by_type, dob.LAG_BY_TYPE_SQL, True),
    ("dob_geo_clusters", dob.dob_geo_clusters, dob.GEO_CLUSTERS_SQL, True),
    ("overview_totals", overview.overview_totals, overview.TOTALS_SQL, True),
    ("overview_borough_volume", overview.overview_borough_volume,
     overview.BOROUGH_VOLUME_SQL, True),
    ("overview_totals_by_borough", overview.overview_totals_by_borough,
     overview.TOTALS_BY_BOROUGH_SQL, False),
    ("address_activity_index", addresses.address_activity_index,
     addresses.ACTIVITY_INDEX_SQL, False),
    ("address_spelling_variants", addresses.address_spelling_variants,
     addresses.SPELLING_VARIANTS_SQL, False),
    ("registration_portfolio", addresses.job_registration_portfolio,
     addresses.REGISTRATION_PORTFOLIO_SQL, False),
    ("landlord_address_components", addresses.landlord_address_components,
     addresses.LANDLORD_COMPONENTS_SQL, False),
    ("source_column_profile", quality.source_column_profile,
     quality.SOURCE_COLUMN_PROFILE_SQL, False),
    ("vehicle_year_rejects", quality.vehicle_year_rejects, quality.VEHICLE_YEAR_REJECTS_SQL, False),
    ("repeated_ticket_audit", quality.repeated_ticket_audit,
     quality.REPEATED_TICKET_AUDIT_SQL, False),
    ("geocode_quality", quality.geocode_quality, quality.GEOCODE_QUALITY_SQL, False),
    ("parking_top_violations_by_slice", slices.parking_top_violations_by_slice,
     slices.TOP_VIOLATIONS_BY_SLICE_SQL, False),
    ("dob_type_distribution_by_slice", slices.dob_type_distribution_by_slice,
     slices.TYPE_DISTRIBUTION_BY_SLICE_SQL, False),
    ("address_match_crosswalk", addresses.address_match_crosswalk,
     addresses.MATCH_CROSSWALK_SQL, False),
    ("housing_open_violation_age", ages.housing_open_violation_age,
     ages.HOUSING_OPEN_AGE_SQL, False),
    ("dob_open_lag_by_borough", ages.dob_open_lag_by_borough, ages.DOB_OPEN_LAG_SQL, False),
    ("housing_change_after_construction", before_after.housing_change_after_construction,
     before_after.HOUSING_CHANGE_SQL, False),
    ("map_layer_tiles", places.map_layer_tiles, places.MAP_TILES_SQL, False),
    ("violation_history", history.violation_history, history.HISTORY_SQL, False),
    ("housing_violation_recurrence", recurrence.housing_violation_recurrence, recurrence.RECURRENCE_SQL, False),
    ("ticket_construction_state", ticket_sites.ticket_construction_state,
     ticket_sites.CONSTRUCTION_STATE_SQL, False),
    ("parking_enforcement_rounds", rounds.parking_enforcement_rounds, rounds.ENFORCEMENT_ROUNDS_SQL, False),
    ("violation_hotspot_tiles", hotspots.violation_hotspot_tiles, hotspots.HOTSPOT_TILES_SQL, False),
]

#: Jobs that take a filter set.
FILTERABLE = [o for o in ORACLES if o[0] in {
    
    
     "housing_class_distribution",
    "housing_borough_share", "housing_top_statuses", "housing_repeat_buildings", "housing_top_zips",
    "housing_borough_class_mix", "housing_rent_impairing", "housing_class_c_zips", "housing_borough_category",
    "housing_monthly_class_trend", "dob_borough_share", "dob_type_distribution", "dob_top_streets", "dob_borough_status",
    "dob_lag_by_type", "dob_geo_clusters", "overview_totals", "overview_borough_volume"}]

STREAM_ORACLES = [
    ("stream_hazard_alerts", recent.hazard_alerts_stream, recent.HAZARD_ALERTS_SQL),
    ("stream_housing_after_construction", recent.housing_after_construction_stream,
     recent.HOUSING_AFTER_CONSTRUCTION_SQL),
]
