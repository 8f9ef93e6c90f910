SELECT 'bioquimicos' AS coleccion, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM bioquimicos)
UNION ALL SELECT 'clinicos', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM clinicos)
UNION ALL SELECT 'geneticos', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM geneticos)
UNION ALL SELECT 'economicos', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM economicos)
UNION ALL SELECT 'generales', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM generales)
UNION ALL SELECT 'sociodemograficos', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM sociodemograficos)
