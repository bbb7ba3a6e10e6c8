-- One registry row per 14-digit id with its street and formatted address.
SELECT cnpj_basico || cnpj_ordem || cnpj_dv AS rid,
       trim(concat_ws(' ', tipo_logradouro, logradouro)) AS street, numero, municipio, uf,
       CASE WHEN trim(concat_ws(' ', tipo_logradouro, logradouro)) = '' AND coalesce(municipio, '') = ''
            THEN NULL
            ELSE trim(concat_ws(' ', tipo_logradouro, logradouro)) || ', ' || coalesce(numero, '') || ' - '
                 || coalesce(bairro, '') || ', ' || coalesce(municipio, '') || '/' || coalesce(uf, '') END AS address
FROM (SELECT DISTINCT * FROM estabelecimento)
