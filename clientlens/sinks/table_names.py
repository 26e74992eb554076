"""Table names that the dashboard expects."""

GROWTH_FLAGS = "LandingPageData_Grow_Flags"
TRANSITION_MATRIX = "TransitionMatrix"
CHURN_SCORES = "Churn_Data"
CHURN_FLAGS = "ChurnFlag"
PRODUCT_REVENUE = "Prod_Rev"
TIMELINE = "CLV_Data"
SNAPSHOT = "Client_Time0"
COHORT_REVENUE = "Avg_Rev_Cohort"
COHORT_CLV = "AvgCLVData"

# Tables overwritten on every refresh.
DASHBOARD_TABLES = (
    GROWTH_FLAGS,
    TRANSITION_MATRIX,
    CHURN_SCORES,
    CHURN_FLAGS,
    PRODUCT_REVENUE,
    TIMELINE,
    SNAPSHOT,
    COHORT_REVENUE,
    COHORT_CLV,
)

# Dashboard tables with one or more rows per client.
CLIENT_LEVEL_TABLES = (
    GROWTH_FLAGS,
    CHURN_SCORES,
    CHURN_FLAGS,
    PRODUCT_REVENUE,
    TIMELINE,
    SNAPSHOT,
)

# Tables published on demand. TRIGGER_COPIES maps each trigger table to its source input.
CLIENT_REVENUE = "Rev_Data"
COLLAPSED_SNAPSHOT = "Client_Time0_Collapsed"
TRIGGER_COPIES = {"TriggerData": "trigger_data", "Trigger_Details": "trigger_details"}

# Reports written to the output directory alongside the tables.
DUPLICATE_PRODUCTS = "reports/repeated_products"
INDICATOR_NAMES = "reports/indicator_names"
NAN_COUNTS = "reports/nan_counts"
ERASURE_REPORT = "reports/erasure"
