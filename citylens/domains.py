"""Fixed axes and labels shown by the dashboard panels.

The order of every tuple is the order in which rows or columns appear.
"""

from __future__ import annotations

# The five boroughs, title case as stored in parking and construction rows.
BOROUGHS = ("Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island")

# Time-of-day periods in day order.
PERIODS = ("Morning", "Afternoon", "Evening", "Night")

# Housing severity classes and their readable labels.
CLASSES = ("A", "B", "C", "I")
CLASS_LABELS = {
    "A": "A (Minor)",
    "B": "B (Non-Hazardous Major)",
    "C": "C (Hazardous)",
    "I": "I (Info)",
}

# Housing violation categories and the output column name of each.
CATEGORIES = (
    ("Fire Safety", "fire_safety"),
    ("General Maintenance", "general_maintenance"),
    ("Heat & Hot Water", "heat_hot_water"),
    ("Lead Paint Risk", "lead_paint_risk"),
    ("Paint & Plaster", "paint_plaster"),
    ("Pests/Infestation", "pests_infestation"),
    ("Plumbing/Leaks", "plumbing_leaks"),
    ("Security/Doors/Windows", "security_doors_windows"),
)

# Construction violation statuses as stored, and the output column name of each.
STATUSES = (
    ("Active", "active"),
    ("Dismissed", "dismissed"),
    ("Disputed Successfully", "disputed_successfully"),
    ("Waived - Pending Dismissal", "waived"),
)

# Descriptions of the construction violation type codes.
TYPE_DESCRIPTIONS = {
    "FTF-PL-PER": "Failure to File Plumbing Permit",
    "FTC-AEU-HAZ": "Failure to Certify (AEU Hazard)",
    "FTF-EN-BENCH": "Failure to File Energy Benchmark",
    "OTHER": "Other Violations",
    "FTF-SC-INITL": "Failure to File Initial Sidewalk",
    "FISPHAZ": "Facade Inspection Hazard",
    "FISPFCS": "Facade Inspection FCS",
    "DQ-EN-BENCH": "Disqualified — Energy Benchmark",
    "FTC-PS-UNSAFE": "Failure to Certify Public Safety",
}

# Row and column labels of the cross-agency correlation matrix.
CORRELATION_LABELS = ("Parking Fines", "Safety Hazards (HPD)", "Construction Risk (DOB)")

# Fixed correlation shown for every cell that pairs parking fines with another
# dataset; it is a published constant of the dashboard, not a measurement.
PARKING_CORRELATION_CONSTANT = 0.04

# Geocoded dataset labels and the map style each dataset uses.
GEOCODING_STYLES = (
    ("Housing (HPD)", "High (Heatmap)"),
    ("Construction (DOB)", "Specific (Cluster)"),
)

# Value of the filter set that means "no filter".
ALL = "All"
