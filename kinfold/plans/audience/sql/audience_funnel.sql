SELECT 'a_totals' AS stage, count(*) AS row_count FROM {{net_spend}}
UNION ALL SELECT 'a_side', count(*) FROM {{join_customers_a}}
UNION ALL SELECT 'b_totals', count(*) FROM {{sum_purchases_b}}
UNION ALL SELECT 'b_side', count(*) FROM {{join_customers_b}}
UNION ALL SELECT 'matched', count(*) FROM {{matched_buyers}}
UNION ALL SELECT 'in_both', count(*) FROM {{matched_buyers}} WHERE a_id IS NOT NULL AND b_id IS NOT NULL
UNION ALL SELECT 'spenders', count(*) FROM {{filter_combined_spend}}
UNION ALL SELECT 'income_passes', count(*) FROM {{filter_income}}
UNION ALL SELECT 'vip_candidates', count(*) FROM {{filter_vip_candidates}}
UNION ALL SELECT 'vip_removed', count(*) FROM {{filter_income}} WHERE id IN (SELECT id FROM {{top_vips}})
UNION ALL SELECT 'earners', count(*) FROM {{anti_join_vip}}
UNION ALL SELECT 'audience', count(*) FROM {{customer_audience}}
