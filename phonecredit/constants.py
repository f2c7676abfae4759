"""Values that decide results and must stay exactly as written."""

# Result and reason labels returned to clients and stored in the audit log.
RESULT_APPROVED = "Одобрение"
RESULT_REJECTED = "Отказ"
REASON_BLACKLIST = "Клиент находится в черном списке"
REASON_INCOME = "Клиент не имеет достаточный уровень дохода"

# Affordability rule: twelve monthly instalments, each below a fifth of income.
INSTALMENT_MONTHS = 12
INCOME_SHARE = 0.2

# Keys a purchase request body must hold, no more and no fewer.
REQUEST_KEYS = ("ctn", "iin", "smartphoneID", "income", "creationDate")

# Column limits of the blacklist and audit tables.
MAX_PHONE_CHARS = 10
MAX_URL_CHARS = 255

# Packed blacklist record: 21 bytes.
RECORD_WIDTH = 21

# Shop layout of the smartphone category.
LISTING_URL_PREFIX = "https://shop.example/phones/smartphones/page"
PRODUCT_URL_PREFIX = "https://shop.example/p/"
PRODUCT_ITEMTYPE = "http://schema.org/Product"

# Spec excerpt patterns for RAM and storage (\d and \D are Unicode-aware).
RAM_PATTERN = r", Оперативная память: (\d+ \D+),"
MEMORY_PATTERN = r", Встроенная память: (\d+)(\D+),"

# Text format of zoneless times in CSV exports and topic messages.
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Default audit clock for reproducible runs.
DEFAULT_AUDIT_NOW = "2026-07-01 00:00:00"
