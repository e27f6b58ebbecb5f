"""Small raw incident tables built by the tests.

All records are made up for the tests; the base record is an ordinary theft on a street.
"""

from precinct.sources.tables import RAW_SCHEMA

BASE = {
    "ID": "1", "Case_Number": "JA1", "Date": "03/07/2016 01:05:00 PM", "Block": "001XX W MAIN ST",
    "IUCR": "0820", "Primary_Type": "THEFT", "Description": "SIMPLE", "Location_Description": "STREET",
    "Arrest": False, "Domestic": False, "Beat": "111", "District": "1", "Ward": "42", "Community_Area": "32",
    "FBI_Code": "06", "X_Coordinate": "1176000", "Y_Coordinate": "1900000", "Year": "2016",
    "Updated_On": "03/14/2016 01:05:00 PM", "Latitude": "41.881832123", "Longitude": "-87.63",
    "Location": "(41.881832123, -87.63)",
}


def raw(spark, *changes):
    """One raw record per dict of changes to the base record."""
    rows = []
    for change in changes:
        rec = dict(BASE)
        rec.update(change)
        rows.append(tuple(rec[f.name] for f in RAW_SCHEMA.fields))
    return spark.createDataFrame(rows, RAW_SCHEMA)
