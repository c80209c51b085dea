"""Reports on the job market, on developers and on open-source activity."""
