-- The terms of job titles and their replacements, in the order in which they apply.
SELECT [
    ['Tec ', 'Técnico '],
    ['Aux ', 'Auxiliar '],
    ['Tecnico ', 'Técnico '],
    ['Tecnologia Da Informacao', 'Tecnologia da Informação'],
    ['Tec Da Informacao', 'Tecnologia da Informação'],
    ['De Laboratorio', 'de Laboratório'],
    ['Laboratorio', 'Laboratório'],
    ['Em Administracao', 'em Administração'],
    ['Em Contabilidade', 'em Contabilidade'],
    ['Em Assuntos Educacionais', 'em Assuntos Educacionais'],
    ['Em Enfermagem', 'em Enfermagem'],
    ['Em Agropecuaria', 'em Agropecuária'],
    ['Em Edificacoes', 'em Edificações'],
    ['Em Eletrotecnica', 'em Eletrotécnica'],
    ['Em Mecanica', 'em Mecânica'],
    ['Em Quimica', 'em Química'],
    ['Em Audiovisual', 'em Audiovisual'],
    ['De Aluno', 'de Aluno'],
    ['De Enfermagem', 'de Enfermagem'],
    ['De Edificacoes', 'de Edificações'],
    ['Bibliotecario-Documentalista', 'Bibliotecário-Documentalista'],
    ['Pedagogo-Area', 'Pedagogo'],
    ['Enfermeiro-Area', 'Enfermeiro'],
    ['Engenheiro-Area', 'Engenheiro'],
    ['Medico - Pcctae', 'Médico'],
    ['Psicologo-Area', 'Psicólogo'],
    ['Economista', 'Economista'],
    ['Nutricionista-Habilitacao', 'Nutricionista'],
    ['Odontologo', 'Odontólogo'],
    ['Auditor', 'Auditor'],
    ['Contador', 'Contador'],
    ['Administrador', 'Administrador'],
    ['Assistente Social', 'Assistente Social'],
    ['Tradutor Interprete De Linguagem Sinais', 'Tradutor e Intérprete de Libras'],
    ['Tecnologo-Formacao', 'Tecnólogo'],
    ['Tecnologo Formacao', 'Tecnólogo'],
    ['Tecnologo', 'Tecnólogo']
]
