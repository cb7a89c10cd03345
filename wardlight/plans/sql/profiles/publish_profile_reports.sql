-- Every figure of the three standard reports.
-- uses: base_type_distribution, base_type_breakdown, validity_counts
SELECT 'base-type-aggregate' AS report_name, column_name, base_type AS type_label,
    'frequency_percentile' AS measure_name, frequency_percentile AS amount
FROM base_type_distribution
UNION ALL
SELECT 'column_base_type_breakdown', column_name, 'all', measure_name, amount
FROM base_type_breakdown UNPIVOT (amount FOR measure_name IN (COLUMNS('^percent_')))
UNION ALL
SELECT 'column-statistics', column_name, semantic_type, measure_name, amount
FROM validity_counts UNPIVOT (amount FOR measure_name IN (COLUMNS('^count_')))
