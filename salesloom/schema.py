"""Column names, data types and sheet label mappings shared by all jobs.

A *fact* holds aggregated sales at the grain of customer segment, product, market, week and
dealer sheet. It does not represent a single transaction.
"""

DIMENSIONS = (
    "customer_gender",
    "customer_age",
    "product_category",
    "sub_category",
    "state",
    "country",
)
MEASURES = ("cost", "quantity", "revenue", "unit_cost", "unit_price")
FACT_COLUMNS = (*DIMENSIONS, "week_start_date", *MEASURES)
BUSINESS_KEY = ("sheet_id", *DIMENSIONS, "week_start_date")

# State names are not unique across countries, so a market needs a composite key.
MARKET_COLUMNS = ("country", "state")

# Maps the required dealer sheet headers to column names.
SHEET_HEADERS = {
    "Customer Gender": "customer_gender",
    "Customer Age": "customer_age",
    "Product Category": "product_category",
    "Sub Category": "sub_category",
    "State": "state",
    "Country": "country",
    "Measure": "measure_name",
}

# Maps the values of a sheet's Measure column to fact column names.
MEASURE_LABELS = {
    "Cost": "cost",
    "Quantity": "quantity",
    "Revenue": "revenue",
    "Unit Cost": "unit_cost",
    "Unit Price": "unit_price",
}

# Strings that represent a missing value in files.
MISSING_TOKENS = ("", "NA", "N/A", "null", "None", "nan")

# Amounts are decimals so that sums, ties and rounding do not depend on row order.
# Sheets may have sub-cent precision; staged facts do not.
SHEET_AMOUNT_TYPE = "decimal(18,6)"
STAGED_AMOUNT_TYPE = "decimal(12,2)"

SEGMENT_WEEK_DDL = (
    "customer_gender string, customer_age int, product_category string, sub_category string, "
    "state string, country string, week_start_date date"
)


def fact_ddl(amount_type: str = STAGED_AMOUNT_TYPE) -> str:
    """Return the DDL schema string for `FACT_COLUMNS`, using `amount_type` for the measures."""
    return ", ".join(
        [SEGMENT_WEEK_DDL, *(f"{measure} {amount_type}" for measure in MEASURES)]
    )
