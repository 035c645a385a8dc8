-- retail_weekly_facts: staged retail rows with a (week, UPC) key.
SELECT md5(concat_ws('-', coalesce(CAST(week_ending_date AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(upc AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS retail_weekly_sales_key, *
FROM (SELECT
    CAST("week_ending_date" AS DATE) AS "week_ending_date",
    CAST("fiscal_week" AS VARCHAR) AS "fiscal_week",
    CAST("file_date" AS DATE) AS "file_date",
    CAST("upc" AS VARCHAR) AS "upc",
    CAST("retailer_item_number" AS VARCHAR) AS "retailer_item_number",
    CAST("item_description" AS VARCHAR) AS "item_description",
    CAST("retail_price" AS DOUBLE) AS "retail_price",
    CAST("total_sales_ty_units" AS DOUBLE) AS "total_sales_ty_units",
    CAST("total_sales_ly_units" AS DOUBLE) AS "total_sales_ly_units",
    CAST("total_sales_units_chg_pct" AS DOUBLE) AS "total_sales_units_chg_pct",
    CAST("total_sales_ty_dollars" AS DOUBLE) AS "total_sales_ty_dollars",
    CAST("total_sales_ly_dollars" AS DOUBLE) AS "total_sales_ly_dollars",
    CAST("total_sales_dollars_chg_pct" AS DOUBLE) AS "total_sales_dollars_chg_pct",
    CAST("comp_sales_ty_units" AS DOUBLE) AS "comp_sales_ty_units",
    CAST("comp_sales_ly_units" AS DOUBLE) AS "comp_sales_ly_units",
    CAST("comp_sales_units_chg_pct" AS DOUBLE) AS "comp_sales_units_chg_pct",
    CAST("comp_sales_ty_dollars" AS DOUBLE) AS "comp_sales_ty_dollars",
    CAST("comp_sales_ly_dollars" AS DOUBLE) AS "comp_sales_ly_dollars",
    CAST("comp_sales_dollars_chg_pct" AS DOUBLE) AS "comp_sales_dollars_chg_pct",
    CAST("noncomp_sales_ty_units" AS DOUBLE) AS "noncomp_sales_ty_units",
    CAST("noncomp_sales_ly_units" AS DOUBLE) AS "noncomp_sales_ly_units",
    CAST("noncomp_sales_units_chg_pct" AS DOUBLE) AS "noncomp_sales_units_chg_pct",
    CAST("noncomp_sales_ty_dollars" AS DOUBLE) AS "noncomp_sales_ty_dollars",
    CAST("noncomp_sales_ly_dollars" AS DOUBLE) AS "noncomp_sales_ly_dollars",
    CAST("noncomp_sales_dollars_chg_pct" AS DOUBLE) AS "noncomp_sales_dollars_chg_pct",
    CAST("dotcom_sales_ty_units" AS DOUBLE) AS "dotcom_sales_ty_units",
    CAST("dotcom_sales_ly_units" AS DOUBLE) AS "dotcom_sales_ly_units",
    CAST("dotcom_sales_units_chg_pct" AS DOUBLE) AS "dotcom_sales_units_chg_pct",
    CAST("dotcom_sales_ty_dollars" AS DOUBLE) AS "dotcom_sales_ty_dollars",
    CAST("dotcom_sales_ly_dollars" AS DOUBLE) AS "dotcom_sales_ly_dollars",
    CAST("dotcom_sales_dollars_chg_pct" AS DOUBLE) AS "dotcom_sales_dollars_chg_pct",
    CAST("total_eoh_ty_units" AS DOUBLE) AS "total_eoh_ty_units",
    CAST("total_eoh_ly_units" AS DOUBLE) AS "total_eoh_ly_units",
    CAST("dc_eoh_ty_units" AS DOUBLE) AS "dc_eoh_ty_units",
    CAST("dc_eoh_ly_units" AS DOUBLE) AS "dc_eoh_ly_units",
    CAST("store_eoh_ty_units" AS DOUBLE) AS "store_eoh_ty_units",
    CAST("store_eoh_ly_units" AS DOUBLE) AS "store_eoh_ly_units",
    CAST("store_in_stock_pct" AS DOUBLE) AS "store_in_stock_pct"
FROM retail_weekly) AS r
