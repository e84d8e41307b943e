"""DataFrame-to-DataFrame operators: event cleaning, daily metrics, match sequences,
snapshots, cohort features, encoders, models, evaluation and scoring."""
