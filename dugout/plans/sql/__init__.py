"""Expected-result SQL files, one per job, read by ``dugout.plans.expected_sql``."""
