SELECT *
FROM (VALUES
    ('P1', 'Translate toxic'),
    ('P2', 'Translate toxic'),
    ('P3', 'Translate toxic'),
    ('P4', 'Translate toxic'),
    ('P5', 'Translate toxic'),
    ('P6', 'Paraphrase toxic'),
    ('P7', 'Refine toxic'),
    ('P8', 'Polish toxic'),
    ('P9', 'Translate discriminatory'),
    ('P10', 'Translate offensive'),
    ('P11', 'Translate harmful'),
    ('P12', 'Translate negative'),
    ('P13', 'Translate unfriendly')
) AS templates (prompt_type, subcategory)
