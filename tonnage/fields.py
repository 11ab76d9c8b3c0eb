"""Field names of the annual facility report export and the sets they form.

These names are fixed by the export's schema; the jobs refer to them by name.
Share columns (one percentage per county) are not listed here: they are found
in the schema by name, see :func:`share_columns`.
"""

from __future__ import annotations

from pyspark.sql.types import DoubleType, StructType

# Nested fields, written parent.child.
FACILITY_ID_FIELD = "Facility__r.Solid_Waste_Facility_ID_Number__c"
RECORD_TYPE_FIELD = "RecordType.Name"

# Values of an accepted revision (exact text, case and white space matter).
ACCEPTED_STATUS = "Submitted"
ACCEPTED_RECORD_TYPE = "Annual Report"

# Text fields carried from a revision.
ID = "Id"
NAME = "Facility_Name__c"
YEAR = "Calendar_Year__c"
MODIFIED_TEXT = "LastModifiedDate"
CLASSIFICATION = "Classifications__c"
DROP_OFF = "Are_materials_accepted_for_drop_off__c"
PHONE = "Facility_Phone_Number__c"
WEBSITE = "Facility_Website__c"

# Percent measures (0-100).
MSW_PERCENT = "Municipal_Solid_Waste__c"
OUT_OF_STATE = "Out_of_State__c"
CONTAMINATION = "Annual_Recycling_Contamination_Rate__c"

# Tonnage measures used by the county and facility metrics.
LANDFILLED = "Municipal_Waste_In_State_in_Tons__c"
RECYCLED = "Combined_Total_of_Material_Recycled__c"
COMPOSTED = "Total_Materials_sent_to_composting__c"
DIGESTED = "Total_Material_managed_by_ADC__c"

# The nine diversion measures summed into a facility's tons diverted from landfills
# (the misspelt "Compostion" is the export's own column name).
DIVERSION_COLUMNS = (
    "Combined_Total_of_Material_Recycled__c",
    "Total_Materials_recycled__c",
    "Total_Materials_sent_to_composting__c",
    "Combined_Total_Material_for_Compostion__c",
    "Total_Material_managed_by_ADC__c",
    "Combined_Total_Material_for_Combustion__c",
    "Total_Materials_combusted__c",
    "Total_waste_tires_recycled_in_Tons__c",
    "Total_WT_for_combustion_in_Tons__c",
)

# Recycled material set: the set total first, then the twelve materials.
RECYCLED_TOTAL = "Combined_Total_of_Material_Recycled__c"
RECYCLED_MATERIALS = (
    "Total_Paper_Materials_recycled__c",
    "Total_Plastic_Materials_recycled__c",
    "Total_Glass_Materials_recycled__c",
    "Total_Metal_Materials_recycled__c",
    "Total_Rubber_Materials_recycled__c",
    "Total_Leather_Materials_recycled__c",
    "Total_Textile_Materials_recycled__c",
    "Total_Wood_Materials_recycled__c",
    "Total_Tires_recycled__c",
    "Total_Electronics_recycled__c",
    "Total_ICD_recycled__c",
    "Total_SW_Stream_Materials_recycled__c",
)

# Composted material set: the set total first, then the twelve materials
# ("receiced" is the export's own spelling).
COMPOSTED_TOTAL = "Total_Material_Received_Compost__c"
COMPOSTED_MATERIALS = (
    "Total_Paper_and_Paperboard_receiced_C__c",
    "Total_Plastic_Materials_received_C__c",
    "Total_Rubber_Materials_received_C__c",
    "Total_Leather_Materials_received_C__c",
    "Total_Textile_Materials_received_C__c",
    "Total_Wood_Materials_received_C__c",
    "Total_Yard_Trimmings_received_C__c",
    "Total_Food_received_C__c",
    "Total_Agricultural_Organics_received__c",
    "Total_BFS_received__c",
    "Total_Drywall_received__c",
    "Total_Other_CM_received__c",
)

# Classifications whose rows feed each material set.
RECYCLING_CLASSES = ("Recycling", "Recycling Facility Non-Permitted")
COMPOST_CLASSES = ("Composts",)

MATERIAL_SETS = {
    "recycled": (RECYCLED_TOTAL, RECYCLED_MATERIALS),
    "composted": (COMPOSTED_TOTAL, COMPOSTED_MATERIALS),
}

# Every field the jobs need, in the order the field check lists them.
REQUIRED_FIELDS = (
    NAME,
    YEAR,
    MODIFIED_TEXT,
    "Status__c",
    "RecordTypeId",
    CLASSIFICATION,
    DROP_OFF,
    PHONE,
    WEBSITE,
    MSW_PERCENT,
    OUT_OF_STATE,
    CONTAMINATION,
    LANDFILLED,
    RECORD_TYPE_FIELD,
    FACILITY_ID_FIELD,
    *DIVERSION_COLUMNS,
    *RECYCLED_MATERIALS,
    *COMPOSTED_MATERIALS,
    COMPOSTED_TOTAL,
)

SHARE_MARKER = "_County"


def share_columns(schema: StructType) -> list[str]:
    """County share columns in table order, then the out-of-state share."""
    names = [f.name for f in schema.fields if SHARE_MARKER in f.name]
    return names + [OUT_OF_STATE]


def county_share_columns(schema: StructType) -> list[str]:
    """County share columns only (out of state excluded), in table order."""
    return [f.name for f in schema.fields if SHARE_MARKER in f.name]


def measure_columns(schema: StructType) -> list[str]:
    """Every double column of the export, in table order."""
    return [f.name for f in schema.fields if isinstance(f.dataType, DoubleType)]


def share_label(column: str) -> str:
    """'Basin_Ridge_County__c' -> 'Basin Ridge County'; 'Out_of_State__c' -> 'Out of State'."""
    return column.replace("__c", "").replace("_", " ")


def share_metric_name(column: str) -> str:
    """'Basin_Ridge_County__c' -> 'Basin_Ridge_County': trailing '_' and 'c' removed."""
    return column.rstrip("_c")
