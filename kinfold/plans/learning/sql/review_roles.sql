-- The reviews that the matcher scores, and which of them it may learn from.
SELECT review_id,
       CASE WHEN same_person IS NULL THEN 'undecided'
            WHEN reviewed_on < DATE '2023-07-01' THEN 'train'
            ELSE 'test' END AS data_role,
       same_person
FROM match_reviews
