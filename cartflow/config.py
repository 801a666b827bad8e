"""Column names and defaults shared by every job."""

GAP = "days_since_prior_order"
LABEL = "label_within7days"
NEXT_GAP = "days_until_next_order"

# The six model features, in the order the models consume them.
FEATURES = [
    "days_since_prior_order",
    "basket_size",
    "avg_days_between_orders",
    "total_orders",
    "avg_basket_size",
    "unique_departments",
]

# An order is positive when the shopper's next order came strictly less than this many days later.
HORIZON_DAYS = 7.0

# Seed of the stratified split and of the models.
SEED = 42
TEST_FRACTION = 0.2

# Number of columns of each raw table as delivered.
RAW_TABLES = ["shop_orders", "prior_lines", "train_lines", "products", "aisles", "departments"]

TRAINING_COLUMNS = [
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "basket_size",
    "days_until_next_order",
    "label_within7days",
    "avg_days_between_orders",
    "total_orders",
    "avg_basket_size",
    "unique_departments",
]

ORDER_COLUMNS = [
    "order_id",
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
    "loaded_at",
]

LINE_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered", "item_file"]
