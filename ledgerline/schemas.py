"""Column names and fixed output schemas of the order-line data model."""

from __future__ import annotations

# Header names of the order-line export, in export order, with the snake-case
# column name each one is stored under.
EXPORT_COLUMNS = (
    ("Row ID", "row_id"),
    ("Order ID", "order_id"),
    ("Order Date", "order_date"),
    ("Ship Date", "ship_date"),
    ("Ship Mode", "ship_mode"),
    ("Customer ID", "customer_id"),
    ("Customer Name", "customer_name"),
    ("Segment", "segment"),
    ("Country", "country"),
    ("City", "city"),
    ("State", "state"),
    ("Postal Code", "postal_code"),
    ("Region", "region"),
    ("Product ID", "product_id"),
    ("Category", "category"),
    ("Sub-Category", "sub_category"),
    ("Product Name", "product_name"),
    ("Sales", "sales"),
)
EXPORT_NAMES = tuple(h for h, _ in EXPORT_COLUMNS)
EXPORT_FIELDS = tuple(c for _, c in EXPORT_COLUMNS)

# Columns a row needs to be loaded, in the order they are checked.
REQUIRED_FIELDS = ("order_id", "product_id", "order_date", "ship_date", "customer_id", "sales")
REQUIRED_NAMES = ("Order ID", "Product ID", "Order Date", "Ship Date", "Customer ID", "Sales")

KEY = ("order_id", "product_id")
DATE_FIELDS = ("order_date", "ship_date")

# Attributes merged as "first non-missing value in file order" by the load.
MERGED_ATTRIBUTES = (
    "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region", "category", "sub_category",
    "product_name",
)

TEXT_FIELDS = (
    "order_id", "ship_mode", "customer_id", "customer_name", "segment", "country", "city",
    "state", "region", "product_id", "category", "sub_category", "product_name",
)

RAW_SALES_COLUMNS = (
    "order_id", "product_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code", "region",
    "category", "sub_category", "product_name", "sales",
)

RAW_SALES_SCHEMA = (
    "order_id string, product_id string, order_date date, ship_date date, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code bigint, region string, category string, sub_category string, "
    "product_name string, sales decimal(18,4)"
)

TYPED_SCHEMA = (
    "row_id bigint, order_id string, order_date date, ship_date date, ship_mode string, "
    "customer_id string, customer_name string, segment string, country string, city string, "
    "state string, postal_code bigint, region string, product_id string, category string, "
    "sub_category string, product_name string, sales decimal(18,4)"
)

FORECAST_SCHEMA = "ds date, yhat double, yhat_lower double, yhat_upper double"

CUSTOMER_COLUMNS = (
    "customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region",
)
PRODUCT_COLUMNS = ("product_id", "category", "sub_category", "product_name")
COHORT_COLUMNS = ("cohort_month", "order_month", "customers", "retained_customers")
FORECAST_COLUMNS = ("ds", "yhat", "yhat_lower", "yhat_upper")
KPI_COLUMNS = ("order_date", "total_orders", "unique_customers", "total_revenue", "avg_order_value")
