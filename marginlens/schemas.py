"""Declared schemas of the raw source tables and the staging column maps.

The raw tables arrive as a full-refresh loader lands them: source column names,
no casts. Each is read with a fixed declared schema so that a type drift in the
source fails the read instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw table -> (source namespace, source table name, declared DDL schema).
# Types are those the operational database stores: ids bigint, money
# decimal(19,4), fractions decimal(5,4), timestamps without time zone.
RAW_TABLES: dict[str, tuple[str, str, str]] = {
    "order_details": (
        "Sales", "SalesOrderDetail",
        "SalesOrderDetailID BIGINT, SalesOrderID BIGINT, CarrierTrackingNumber STRING, "
        "OrderQty INT, ProductID BIGINT, SpecialOfferID BIGINT, UnitPrice DECIMAL(19,4), "
        "UnitPriceDiscount DECIMAL(5,4), LineTotal DECIMAL(38,6), rowguid STRING, "
        "ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ",
    ),
    "order_headers": (
        "Sales", "SalesOrderHeader",
        "SalesOrderID BIGINT, RevisionNumber INT, OrderDate TIMESTAMP_NTZ, "
        "DueDate TIMESTAMP_NTZ, ShipDate TIMESTAMP_NTZ, Status INT, OnlineOrderFlag BOOLEAN, "
        "SalesOrderNumber STRING, PurchaseOrderNumber STRING, AccountNumber STRING, "
        "CustomerID BIGINT, SalesPersonID BIGINT, TerritoryID BIGINT, BillToAddressID BIGINT, "
        "ShipToAddressID BIGINT, ShipMethodID BIGINT, CreditCardID BIGINT, "
        "CreditCardApprovalCode STRING, CurrencyRateID BIGINT, SubTotal DECIMAL(19,4), "
        "TaxAmt DECIMAL(19,4), Freight DECIMAL(19,4), rowguid STRING, "
        "ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ",
    ),
    "products": (
        "Production", "Product",
        "ProductID BIGINT, Name STRING, ProductNumber STRING, MakeFlag BOOLEAN, "
        "FinishedGoodsFlag BOOLEAN, Color STRING, SafetyStockLevel INT, ReorderPoint INT, "
        "StandardCost DECIMAL(19,4), ListPrice DECIMAL(19,4), Size STRING, "
        "SizeUnitMeasureCode STRING, WeightUnitMeasureCode STRING, Weight DECIMAL(8,2), "
        "DaysToManufacture INT, ProductLine STRING, Class STRING, Style STRING, "
        "ProductSubcategoryID BIGINT, ProductModelID BIGINT, SellStartDate TIMESTAMP_NTZ, "
        "SellEndDate TIMESTAMP_NTZ, DiscontinuedDate TIMESTAMP_NTZ, rowguid STRING, "
        "ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ",
    ),
    "cost_history": (
        "Production", "ProductCostHistory",
        "ProductID BIGINT, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ, "
        "ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ, StandardCost DECIMAL(19,4)",
    ),
    "list_price_history": (
        "Production", "ProductListPriceHistory",
        "ProductID BIGINT, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ, "
        "ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ, ListPrice DECIMAL(19,4)",
    ),
    "special_offers": (
        "Sales", "SpecialOffer",
        "SpecialOfferID BIGINT, Description STRING, DiscountPct DECIMAL(5,4), Type STRING, "
        "Category STRING, StartDate TIMESTAMP_NTZ, EndDate TIMESTAMP_NTZ, MinQty INT, "
        "MaxQty INT, rowguid STRING, ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ",
    ),
    "sales_customers": (
        "Sales", "Customer",
        "CustomerID BIGINT, PersonID BIGINT, StoreID BIGINT, TerritoryID BIGINT, "
        "AccountNumber STRING, rowguid STRING, ModifiedDate TIMESTAMP_NTZ, "
        "_extracted_at TIMESTAMP_NTZ",
    ),
    "stores": (
        "Sales", "Store",
        "BusinessEntityID BIGINT, Name STRING, SalesPersonID BIGINT, Demographics STRING, "
        "rowguid STRING, ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ",
    ),
    "sales_people": (
        "Sales", "SalesPerson",
        "BusinessEntityID BIGINT, TerritoryID BIGINT, SalesQuota DECIMAL(19,4), "
        "Bonus DECIMAL(19,4), CommissionPct DECIMAL(5,4), SalesYTD DECIMAL(19,4), "
        "SalesLastYear DECIMAL(19,4), rowguid STRING, ModifiedDate TIMESTAMP_NTZ, "
        "_extracted_at TIMESTAMP_NTZ",
    ),
    "territories": (
        "Sales", "SalesTerritory",
        "TerritoryID BIGINT, Name STRING, CountryRegionCode STRING, `Group` STRING, "
        "SalesYTD DECIMAL(19,4), SalesLastYear DECIMAL(19,4), CostYTD DECIMAL(19,4), "
        "CostLastYear DECIMAL(19,4), rowguid STRING, ModifiedDate TIMESTAMP_NTZ, "
        "_extracted_at TIMESTAMP_NTZ",
    ),
    "product_categories": (
        "Production", "ProductCategory",
        "ProductCategoryID BIGINT, Name STRING, rowguid STRING, ModifiedDate TIMESTAMP_NTZ, "
        "_extracted_at TIMESTAMP_NTZ",
    ),
    "product_subcategories": (
        "Production", "ProductSubcategory",
        "ProductSubcategoryID BIGINT, ProductCategoryID BIGINT, Name STRING, rowguid STRING, "
        "ModifiedDate TIMESTAMP_NTZ, _extracted_at TIMESTAMP_NTZ",
    ),
}

# Source tables of the operational database that have no landed copy here but
# whose staging models exist: their declared schemas, for callers that have them.
EXTRA_SOURCE_TABLES: dict[str, tuple[str, str, str]] = {
    "country_regions": (
        "Person", "CountryRegion",
        "CountryRegionCode STRING, Name STRING, ModifiedDate TIMESTAMP_NTZ",
    ),
    "persons": (
        "Person", "Person",
        "BusinessEntityID BIGINT, PersonType STRING, FirstName STRING, LastName STRING, "
        "EmailPromotion INT, Demographics STRING, ModifiedDate TIMESTAMP_NTZ",
    ),
    "product_inventory": (
        "Production", "ProductInventory",
        "ProductID BIGINT, LocationID BIGINT, Shelf STRING, Bin INT, Quantity INT, "
        "ModifiedDate TIMESTAMP_NTZ",
    ),
    "special_offer_products": (
        "Sales", "SpecialOfferProduct",
        "SpecialOfferID BIGINT, ProductID BIGINT, ModifiedDate TIMESTAMP_NTZ",
    ),
}


def raw_schema(table: str) -> StructType:
    """The declared StructType of a raw table."""
    spec = RAW_TABLES.get(table) or EXTRA_SOURCE_TABLES[table]
    return StructType.fromDDL(spec[2])


# Staged model -> ordered (raw column, staged column) pairs. The staged names
# and their order are the star schema's public column names.
STAGING_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "stg_country_region": [
        ("Name", "person_country_region_name"),
        ("ModifiedDate", "person_country_region_modified_date"),
        ("CountryRegionCode", "person_country_region_code"),
    ],
    "stg_person": [
        ("FirstName", "person_first_name"),
        ("LastName", "person_last_name"),
        ("PersonType", "person_type"),
        ("Demographics", "person_demographics"),
        ("ModifiedDate", "person_modified_date"),
        ("EmailPromotion", "person_email_promotion"),
        ("BusinessEntityID", "person_business_entity_id"),
    ],
    "stg_product": [
        ("Name", "product_name"),
        ("Size", "product_size"),
        ("Class", "product_class"),
        ("Color", "product_color"),
        ("Style", "product_style"),
        ("Weight", "product_weight"),
        ("MakeFlag", "product_make_flag"),
        ("ListPrice", "product_list_price"),
        ("ProductID", "product_id"),
        ("ProductLine", "product_line"),
        ("SellEndDate", "product_sell_end_date"),
        ("ModifiedDate", "product_modified_date"),
        ("ReorderPoint", "product_reorder_point"),
        ("StandardCost", "product_standard_cost"),
        ("ProductNumber", "product_number"),
        ("SellStartDate", "product_sell_start_date"),
        ("ProductModelID", "product_model_id"),
        ("DiscontinuedDate", "product_discontinued_date"),
        ("SafetyStockLevel", "product_safety_stock_level"),
        ("DaysToManufacture", "product_days_to_manufacture"),
        ("FinishedGoodsFlag", "product_finished_goods_flag"),
        ("SizeUnitMeasureCode", "product_size_unit_measure_code"),
        ("ProductSubcategoryID", "product_subcategory_id"),
        ("WeightUnitMeasureCode", "product_weight_unit_measure_code"),
    ],
    "stg_product_category": [
        ("Name", "product_category_name"),
        ("ProductCategoryID", "product_category_id"),
        ("ModifiedDate", "product_category_modified_date"),
    ],
    "stg_product_cost_history": [
        ("ProductID", "product_id"),
        ("StandardCost", "product_standard_cost"),
        ("ModifiedDate", "product_modified_date"),
        ("EndDate", "end_date"),
        ("StartDate", "start_date"),
    ],
    "stg_product_inventory": [
        ("Bin", "product_bin"),
        ("Shelf", "product_shelf"),
        ("Quantity", "product_quantity"),
        ("ProductID", "product_id"),
        ("LocationID", "product_location_id"),
        ("ModifiedDate", "product_inventory_modified_date"),
    ],
    "stg_product_list_price_history": [
        ("ProductID", "product_id"),
        ("ListPrice", "list_price"),
        ("ModifiedDate", "modified_date"),
        ("StartDate", "list_price_start_date"),
        ("EndDate", "list_price_end_date"),
    ],
    "stg_product_subcategory": [
        ("Name", "product_subcategory_name"),
        ("ProductCategoryID", "product_category_id"),
        ("ModifiedDate", "product_subcategory_modified_date"),
        ("ProductSubcategoryID", "product_subcategory_id"),
    ],
    "stg_sales_customer": [
        ("StoreID", "customer_store_id"),
        ("PersonID", "customer_person_id"),
        ("CustomerID", "customer_id"),
        ("TerritoryID", "customer_territory_id"),
        ("AccountNumber", "customer_account_number"),
        ("ModifiedDate", "customer_modified_date"),
    ],
    "stg_sales_order_header": [
        ("Status", "so_status"),
        ("TaxAmt", "tax_amount"),
        ("DueDate", "due_date"),
        ("Freight", "freight"),
        ("ShipDate", "ship_date"),
        ("SubTotal", "subtotal"),
        ("OrderDate", "order_date"),
        ("CustomerID", "customer_id"),
        ("TerritoryID", "territory_id"),
        ("CreditCardID", "credit_card_id"),
        ("ModifiedDate", "modified_date"),
        ("SalesOrderID", "sales_order_id"),
        ("ShipMethodID", "ship_method_id"),
        ("AccountNumber", "account_number"),
        ("SalesPersonID", "sales_person_id"),
        ("CurrencyRateID", "currency_rate_id"),
        ("RevisionNumber", "revision_number"),
        ("BillToAddressID", "bill_to_address_id"),
        ("OnlineOrderFlag", "online_order_flag"),
        ("ShipToAddressID", "ship_to_address_id"),
        ("SalesOrderNumber", "sales_order_number"),
        ("PurchaseOrderNumber", "purchase_order_number"),
        ("CreditCardApprovalCode", "credit_card_approval_code"),
    ],
    "stg_sales_order_detail": [
        ("OrderQty", "order_quantity"),
        ("ProductID", "product_id"),
        ("LineTotal", "line_total"),
        ("UnitPrice", "unit_price"),
        ("ModifiedDate", "modified_date"),
        ("SalesOrderID", "sales_order_id"),
        ("SpecialOfferID", "special_offer_id"),
        ("UnitPriceDiscount", "unit_price_discount"),
        ("SalesOrderDetailID", "sales_order_detail_id"),
        ("CarrierTrackingNumber", "carrier_tracking_number"),
    ],
    "stg_sales_person": [
        ("Bonus", "bonus"),
        ("SalesYTD", "sales_ytd"),
        ("SalesQuota", "sales_quota"),
        ("TerritoryID", "territory_id"),
        ("ModifiedDate", "modified_date"),
        ("CommissionPct", "commission_pct"),
        ("SalesLastYear", "sales_last_year"),
        ("BusinessEntityID", "business_entity_id"),
    ],
    "stg_sales_special_offer": [
        ("Type", "special_offer_type"),
        ("MaxQty", "special_offer_max_qty"),
        ("MinQty", "special_offer_min_qty"),
        ("EndDate", "special_offer_end_date"),
        ("Category", "special_offer_category"),
        ("StartDate", "special_offer_start_date"),
        ("Description", "special_offer_description"),
        ("DiscountPct", "special_offer_discount_pct"),
        ("ModifiedDate", "special_offer_modified_date"),
        ("SpecialOfferID", "special_offer_id"),
    ],
    "stg_sales_special_offer_product": [
        ("ProductID", "product_id"),
        ("ModifiedDate", "product_modified_date"),
        ("SpecialOfferID", "product_special_offer_id"),
    ],
    "stg_sales_store": [
        ("Name", "sales_store_name"),
        ("Demographics", "sales_store_demographics"),
        ("ModifiedDate", "sales_store_modified_date"),
        ("BusinessEntityID", "sales_store_business_entity_id"),
        ("SalesPersonID", "sales_store_sales_person_id"),
    ],
    "stg_sales_territory": [
        ("Name", "sales_territory_name"),
        ("Group", "sales_territory_group"),
        ("CostYTD", "sales_territory_cost_ytd"),
        ("SalesYTD", "sales_territory_sales_ytd"),
        ("TerritoryID", "sales_territory_id"),
        ("CostLastYear", "sales_territory_cost_last_year"),
        ("ModifiedDate", "sales_territory_modified_date"),
        ("SalesLastYear", "sales_territory_sales_last_year"),
        ("CountryRegionCode", "sales_territory_country_region_code"),
    ],
}

# Staged model -> the raw table it stages.
STAGING_SOURCE: dict[str, str] = {
    "stg_country_region": "country_regions",
    "stg_person": "persons",
    "stg_product": "products",
    "stg_product_category": "product_categories",
    "stg_product_cost_history": "cost_history",
    "stg_product_inventory": "product_inventory",
    "stg_product_list_price_history": "list_price_history",
    "stg_product_subcategory": "product_subcategories",
    "stg_sales_customer": "sales_customers",
    "stg_sales_order_header": "order_headers",
    "stg_sales_order_detail": "order_details",
    "stg_sales_person": "sales_people",
    "stg_sales_special_offer": "special_offers",
    "stg_sales_special_offer_product": "special_offer_products",
    "stg_sales_store": "stores",
    "stg_sales_territory": "territories",
}
