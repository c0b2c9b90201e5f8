-- Each run's features in recorded order, first position of a repeated name.
SELECT run_id, CAST(pos - 1 AS INTEGER) AS position, feature_name FROM (
    SELECT run_id, features_to_use, unnest(features_to_use) AS feature_name,
           generate_subscripts(features_to_use, 1) AS pos
    FROM model_runs
) WHERE list_position(features_to_use, feature_name) = pos
