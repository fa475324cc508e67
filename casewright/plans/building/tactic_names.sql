SELECT * FROM (VALUES
    ('Recon', 'Reconnaissance'),
    ('Execution', 'Execution'),
    ('Persistence', 'Persistence'),
    ('Privilege Escalation', 'Privilege Escalation'),
    ('Evasion', 'Defense Evasion'),
    ('Discovery', 'Discovery'),
    ('Lateral Movement', 'Lateral Movement'),
    ('Collection', 'Collection'),
    ('C2', 'Command and Control'),
    ('Exfil', 'Exfiltration')
) AS names (mitre_category, subcategory)
