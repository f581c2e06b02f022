-- Store descriptions, requirements and language lists with every tag removed.
SELECT ingest_seq, steam_appid,
       regexp_replace(detailed_description, '<[^>]*>', '', 'g') AS description_text,
       regexp_replace(regexp_replace(pc_requirements_minimum, '<[^>]*>', '', 'g'), '[\r\n\t]', '', 'g')
           AS requirements_text,
       replace(regexp_replace(supported_languages, '<[^>]*>', '', 'g'), '*', ' ') AS languages_text
FROM store_details_raw
