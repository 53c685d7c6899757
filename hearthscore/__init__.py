"""Household health survey analytics on Spark: ETL, risk model training and alert scoring."""

from hearthscore.studies import PREGNANCY, STUDIES, VIOLENCE, Study

__all__ = ["PREGNANCY", "STUDIES", "VIOLENCE", "Study"]
