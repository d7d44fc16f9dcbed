"""Codes, names and constants shared by all jobs."""

# Species reported by both the inventory and fire jobs.
SPECIES = ("BC", "CH4", "CO", "CO2", "N2O", "NH3", "NMVOC", "NOx", "OC", "SO2")

# Country code reserved for the total across all countries.
WORLD = "World"

# Countries that socio-economic datasets only report together: merged code -> members.
COUNTRY_GROUPS = {
    "isr_pse": ("isr", "pse"),
    "sdn_ssd": ("sdn", "ssd"),
    "srb_ksv": ("srb", "srb (kosovo)"),
}

# Label columns of an inventory series.
INVENTORY_LABELS = ("em", "country", "sector", "units")

# Unit for each species in the combined history.
YEARLY_UNITS = {em: f"Mt {em}/yr" for em in SPECIES}

# Units expected by downstream consumers of the inventory file. N2O has no agreed unit, so it is left blank.
INVENTORY_UNITS = {em: unit for em, unit in YEARLY_UNITS.items() if em != "N2O"}

# Reporting sector for each fire type.
BURNING_SECTORS = {
    "AGRI": "Agricultural Waste Burning",
    "BORF": "Forest Burning",
    "DEFO": "Forest Burning",
    "PEAT": "Peat Burning",
    "SAVA": "Grassland Burning",
    "TEMF": "Forest Burning",
}
FIRE_TYPES = tuple(BURNING_SECTORS)

# Units of the monthly dry matter and carbon rasters.
RASTER_UNITS = {"DM": "kg DM m-2 / month", "C": "g C m-2 / month"}

# Volatile organic compounds are measured by either total mass or carbon mass.
VOC_AS_MASS = "kg VOC"
VOC_AS_CARBON = "kg C"
VOC_UNITS = (VOC_AS_MASS, VOC_AS_CARBON)

# Report variables share this prefix and use different names for two species.
VARIABLE_ROOT = "CMIP7 History|Emissions"
REPORT_SPECIES = {"NMVOC": "VOC", "SO2": "Sulfur"}
REPORT_MODEL = "History"

# Molar mass ratio: fire NOx is reported as NO, inventory NOx as NO2.
NO2_PER_NO = 46 / 30

# Default input data releases.
INVENTORY_RELEASE = "2024_07_08"
FIRE_RELEASE = "BURN2.1s"
