WITH /*fr_de_posts*/, /*bernoulli_model*/
SELECT _id, file_name, lang, predicted FROM bpred
