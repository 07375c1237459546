WITH counts(table_name, column_name, filled_rows, total_rows) AS (
    SELECT 'customers', 'customer_id', count(customer_id), count(*) FROM bronze_customers
    UNION ALL SELECT 'customers', 'first_name', count(first_name), count(*) FROM bronze_customers
    UNION ALL SELECT 'customers', 'last_name', count(last_name), count(*) FROM bronze_customers
    UNION ALL SELECT 'customers', 'email', count(email), count(*) FROM bronze_customers
    UNION ALL SELECT 'customers', 'created_at', count(created_at), count(*) FROM bronze_customers
    UNION ALL SELECT 'customers', 'created_by', count(created_by), count(*) FROM bronze_customers
    UNION ALL SELECT 'orders', 'order_id', count(order_id), count(*) FROM bronze_orders
    UNION ALL SELECT 'orders', 'customer_id', count(customer_id), count(*) FROM bronze_orders
    UNION ALL SELECT 'orders', 'product_item_id', count(product_item_id), count(*) FROM bronze_orders
    UNION ALL SELECT 'orders', 'ordered_quantity', count(ordered_quantity), count(*) FROM bronze_orders
    UNION ALL SELECT 'orders', 'order_status', count(order_status), count(*) FROM bronze_orders
    UNION ALL SELECT 'orders', 'created_at', count(created_at), count(*) FROM bronze_orders
    UNION ALL SELECT 'orders', 'created_by', count(created_by), count(*) FROM bronze_orders
    UNION ALL SELECT 'products', 'item_id', count(item_id), count(*) FROM bronze_products
    UNION ALL SELECT 'products', 'product_name', count(product_name), count(*) FROM bronze_products
    UNION ALL SELECT 'products', 'quantity', count(quantity), count(*) FROM bronze_products
    UNION ALL SELECT 'products', 'unit_price', count(unit_price), count(*) FROM bronze_products
    UNION ALL SELECT 'products', 'created_at', count(created_at), count(*) FROM bronze_products
    UNION ALL SELECT 'products', 'created_by', count(created_by), count(*) FROM bronze_products
    UNION ALL SELECT 'product_categories', 'category_id', count(category_id), count(*) FROM bronze_product_categories
    UNION ALL SELECT 'product_categories', 'category_name', count(category_name), count(*)
        FROM bronze_product_categories
    UNION ALL SELECT 'product_categories', 'created_at', count(created_at), count(*) FROM bronze_product_categories
    UNION ALL SELECT 'product_categories', 'created_by', count(created_by), count(*) FROM bronze_product_categories
    UNION ALL SELECT 'products_x_category', 'item_id', count(item_id), count(*) FROM bronze_products_x_category
    UNION ALL SELECT 'products_x_category', 'category_id', count(category_id), count(*) FROM bronze_products_x_category
)
SELECT table_name, column_name, total_rows - filled_rows AS null_rows, total_rows, null_rows = 0 AS passed
FROM counts
