"""Directory layout for job outputs."""

from hearthscore.studies import Study


def study_folder(root: str, study: Study) -> str:
    """Return a study's directory under a master, model or report root."""
    return f"{root}/{study.name}"


def year_folder(root: str, year: int) -> str:
    """Return the partition directory for ``year`` under ``root``."""
    return f"{root}/survey_year={year}"
