"""Small report exports built in tests, with the export's full schema.

Every row is made up for the test; unspecified fields are null, and status and record
type default to an accepted annual report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tonnage import fields as FD

TEXT = ["Id", "Status__c", "RecordTypeId", FD.NAME, FD.YEAR, FD.MODIFIED_TEXT, FD.CLASSIFICATION, FD.DROP_OFF, FD.PHONE, FD.WEBSITE]
PERCENTS = [FD.MSW_PERCENT, FD.OUT_OF_STATE, FD.CONTAMINATION]
TONNAGE = list(
    dict.fromkeys([FD.LANDFILLED, *FD.DIVERSION_COLUMNS, *FD.RECYCLED_MATERIALS, FD.COMPOSTED_TOTAL, *FD.COMPOSTED_MATERIALS])
)


def schema(counties: tuple[str, ...]) -> StructType:
    fields = [StructField(c, StringType()) for c in TEXT[:3]]
    fields.insert(2, StructField("RecordType", StructType([StructField("Name", StringType())])))
    fields.append(StructField("Facility__r", StructType([StructField("Solid_Waste_Facility_ID_Number__c", StringType())])))
    fields += [StructField(c, StringType()) for c in TEXT[3:]]
    fields += [StructField(c, DoubleType()) for c in PERCENTS]
    fields += [StructField(c, DoubleType()) for c in counties]
    fields += [StructField(c, DoubleType()) for c in TONNAGE]
    return StructType(fields)


# Short names for the measures the tests set most often.
ALIASES = {
    "msw": FD.MSW_PERCENT,
    "oos": FD.OUT_OF_STATE,
    "contam": FD.CONTAMINATION,
    "rec": FD.RECYCLED,
    "comp": FD.COMPOSTED,
    "dig": FD.DIGESTED,
    "land": FD.LANDFILLED,
    "year": FD.YEAR,
    "modified": FD.MODIFIED_TEXT,
    "name": FD.NAME,
    "cls": FD.CLASSIFICATION,
}


def reports(spark: SparkSession, rows: list[dict], counties: tuple[str, ...] = ("Alder_County__c", "Basin_Ridge_County__c")) -> DataFrame:
    """A report export with one row per dict; keys may use :data:`ALIASES`.

    ``facility_id`` and ``record_type`` set the nested fields.
    """
    sch = schema(counties)
    out = []
    for i, r in enumerate(rows):
        r = {ALIASES.get(k, k): v for k, v in r.items()}
        values = []
        for f in sch.fields:
            if f.name == "RecordType":
                values.append((r.get("record_type", FD.ACCEPTED_RECORD_TYPE),))
            elif f.name == "Facility__r":
                values.append((r.get("facility_id"),))
            elif f.name == "Id":
                values.append(r.get("Id", f"R{i:05d}"))
            elif f.name == "Status__c":
                values.append(r.get("Status__c", FD.ACCEPTED_STATUS))
            else:
                v = r.get(f.name)
                values.append(float(v) if isinstance(v, int) and isinstance(f.dataType, DoubleType) else v)
        out.append(tuple(values))
    return spark.createDataFrame(out, sch)
