"""DataFrame -> DataFrame operators of the study, grouped by stage."""
