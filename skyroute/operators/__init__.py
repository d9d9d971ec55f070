"""DataFrame -> DataFrame operators: cleansing, airport resolution, reports,
network measures, audits and load-control bookkeeping."""
