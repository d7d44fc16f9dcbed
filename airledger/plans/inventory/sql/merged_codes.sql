-- The countries that are reported together.
SELECT *
FROM (
    VALUES ('isr', 'isr_pse'), ('pse', 'isr_pse'), ('sdn', 'sdn_ssd'), ('ssd', 'sdn_ssd'),
           ('srb', 'srb_ksv'), ('srb (kosovo)', 'srb_ksv')
) AS codes(country, merged)
