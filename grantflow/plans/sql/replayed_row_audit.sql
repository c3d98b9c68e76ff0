-- Groups of stored rows with equal business fields under different uuids.
SELECT min(uuid) AS first_uuid, count(*) AS n_copies, code_projet, siret
FROM grant_rows
GROUP BY code_projet,
         libelle_projet,
         type_de_projet,
         action,
         programme,
         volet,
         thematique,
         appel_a_projet,
         date_de_depot_dun_dossier_complet,
         date_de_decision_initiale_pm,
         date_de_notification,
         description_courte,
         duree_du_projet_mois,
         acteur,
         siret,
         siren,
         montants_autorises_subventions,
         montants_autorises_ar,
         total_autorise,
         total_autorise_avant_indus,
         total_contractualise,
         total_contractualise_avant_indus,
         total_indus,
         type_etablissement,
         code_insee_etablissement,
         libelle_commune_etablissement,
         code_naf,
         longitude_commune_etablissement,
         latitude_commune_etablissement,
         code_departement,
         libelle_departement,
         code_region,
         libelle_region,
         code_epci
HAVING count(*) >= 2
