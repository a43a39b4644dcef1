"""DataFrame operators: cleaning, linkage, features, statistics, signals, model, scoring, rollups, scopes and checks."""
